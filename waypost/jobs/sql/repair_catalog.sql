WITH spellings AS (
    SELECT state_code, state_name, spelling = state_name AS is_name,
        trim(regexp_replace(lower(spelling), '[^\p{L}0-9]+', ' ', 'g'), ' ') AS key
    FROM (SELECT *, unnest([state_code, state_name]) AS spelling FROM state_codes)
), respelt AS (
    SELECT place_id, lat, lng, county, p.state AS given_state, coalesce(
        (
            SELECT min(state_name) FROM spellings s
            WHERE s.key = p.key HAVING count(DISTINCT state_name) = 1
        ),
        (
            SELECT min(state_name) FROM spellings s
            WHERE s.state_code = p.state_code AND is_name AND levenshtein(s.key, p.key) <= 2
                AND p.key NOT IN (SELECT key FROM spellings)
        ),
        p.state
    ) AS state
    FROM (
        SELECT *, trim(regexp_replace(lower(state), '[^\p{L}0-9]+', ' ', 'g'), ' ') AS key
        FROM catalog_places
    ) p
), readings AS (
    SELECT * FROM (
        SELECT place_id, state, county, unnest([1, 2, 3, 4]) AS preference,
            unnest([NULL, 'swapped_point', 'mirrored_lng', 'mirrored_lat']) AS repair,
            unnest([lat, lng, lat, -lat]) AS north, unnest([lng, lat, -lng, lng]) AS east
        FROM respelt
    )
    WHERE north BETWEEN -90 AND 90 AND east BETWEEN -180 AND 180 AND (north <> 0 OR east <> 0)
), centres AS (
    SELECT state, county,
        list_sort(list(north))[(count(*) + 1) // 2] AS centre_lat,
        list_sort(list(east))[(count(*) + 1) // 2] AS centre_lng
    FROM readings WHERE preference = 1 GROUP BY state, county HAVING count(*) >= 5
), at_home AS (
    SELECT place_id, repair, north, east FROM readings JOIN centres USING (state, county)
    WHERE round(2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(centre_lat - north) / 2), 2)
        + cos(radians(north)) * cos(radians(centre_lat))
        * pow(sin(radians(centre_lng - east) / 2), 2)
    )))) <= 200000
    QUALIFY preference = min(preference) OVER (PARTITION BY place_id)
)
SELECT place_id,
    list_filter([if(state <> given_state, 'respelt_state', NULL), repair], lambda r: r IS NOT NULL)
        AS repairs,
    state, coalesce(north, lat) AS lat, coalesce(east, lng) AS lng
FROM respelt LEFT JOIN at_home USING (place_id)
WHERE state <> given_state OR repair IS NOT NULL
