-- uses: close_pairs, located_places
WITH RECURSIVE neighbours AS (
    SELECT place_id, other_id FROM close_pairs WHERE distance_m <= 1000
), core AS (
    SELECT place_id FROM neighbours GROUP BY place_id HAVING count(*) >= 5
), reached AS (
    SELECT place_id, place_id AS origin FROM core
    UNION
    SELECT other_id, origin FROM reached JOIN core USING (place_id) JOIN neighbours USING (place_id)
    WHERE origin <= place_id
)
SELECT place_id,
    CASE
        WHEN place_id IN (FROM core) THEN 'core'
        WHEN hotspot_id IS NOT NULL THEN 'border'
        ELSE 'noise'
    END AS role,
    hotspot_id
FROM located_places
LEFT JOIN (SELECT place_id, min(origin) AS hotspot_id FROM reached GROUP BY place_id)
    USING (place_id)
