-- uses: close_pairs
WITH RECURSIVE keyed AS (
    SELECT *, lower(regexp_replace(name, '[^A-Za-z0-9]', '', 'g')) AS key FROM catalog_places
), matches AS (
    SELECT a.place_id, b.place_id AS other_id
    FROM keyed a JOIN keyed b USING (link) WHERE link <> ''
    UNION
    SELECT a.place_id, other_id
    FROM close_pairs JOIN keyed a USING (place_id) JOIN keyed b ON b.place_id = other_id
    WHERE a.key = b.key AND a.key <> '' AND distance_m <= 500
), reached AS (
    SELECT place_id, place_id AS origin FROM catalog_places
    UNION
    SELECT other_id, origin FROM reached JOIN matches USING (place_id) WHERE origin < other_id
)
SELECT place_id, attraction_id, count(*) OVER attraction AS members,
    row_number() OVER (attraction ORDER BY published_at DESC, place_id DESC) = 1 AS chosen
FROM catalog_places
JOIN (SELECT place_id, min(origin) AS attraction_id FROM reached GROUP BY place_id) USING (place_id)
WINDOW attraction AS (PARTITION BY attraction_id)
