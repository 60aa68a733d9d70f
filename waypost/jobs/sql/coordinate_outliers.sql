-- uses: located_places
WITH centres AS (
    SELECT state, county,
        list_sort(list(lat))[(count(*) + 1) // 2] AS centre_lat,
        list_sort(list(lng))[(count(*) + 1) // 2] AS centre_lng
    FROM located_places GROUP BY state, county HAVING count(*) >= 5
)
SELECT place_id, state, county, centre_lat, centre_lng,
    round(2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(centre_lat - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(centre_lat))
        * pow(sin(radians(centre_lng - lng) / 2), 2)
    ))))::BIGINT AS distance_m
FROM located_places JOIN centres USING (state, county)
WHERE distance_m > 200000
