-- All pairs of located places within 25 km, which is under a quarter of a degree of latitude.
-- uses: located_places
SELECT a.place_id, b.place_id AS other_id,
    round(2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat))
        * pow(sin(radians(b.lng - a.lng) / 2), 2)
    ))))::BIGINT AS distance_m
FROM located_places a JOIN located_places b ON b.lat BETWEEN a.lat - 0.25 AND a.lat + 0.25
WHERE distance_m <= 25000
