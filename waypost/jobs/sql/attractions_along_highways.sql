-- Distances come from bearings on the sphere, not from vectors as in the job.
-- uses: located_places, resolved_answers with road_lookups as geocode_responses
WITH named AS (
    SELECT *,
        list_filter(components, lambda c: list_contains(c.types, 'locality'))[-1].long_name
            AS locality,
        regexp_extract(
            list_filter(components, lambda c: list_contains(c.types, 'route'))[-1].long_name,
            '(?s)^(.*) mile ([0-9]+)$', ['highway', 'mile']) AS route
    FROM resolved_answers
    WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND (lat <> 0 OR lng <> 0)
), posts AS (
    SELECT state, locality, route.highway, try_cast(route.mile AS BIGINT) AS from_mile,
        radians(lat) AS lat_a, radians(lng) AS lng_a
    FROM named WHERE state IS NOT NULL AND locality IS NOT NULL AND from_mile IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state, locality, route.highway, from_mile
        ORDER BY requested_at DESC, lookup_id DESC) = 1
), stretches AS (
    SELECT *, lead(from_mile) OVER road AS to_mile,
        lead(lat_a) OVER road AS lat_b, lead(lng_a) OVER road AS lng_b
    FROM posts WINDOW road AS (PARTITION BY state, locality, highway ORDER BY from_mile)
), angles AS (
    SELECT place_id, s.*, radians(p.lat) AS lat_p, radians(p.lng) AS lng_p,
        list_transform(
            [[lat_a, lng_a, lat_b, lng_b], [lat_a, lng_a, lat_p, lng_p],
                [lat_b, lng_b, lat_p, lng_p]],
            lambda v: {
                'apart': 2 * asin(sqrt(least(1, sin((v[3] - v[1]) / 2) ^ 2
                    + cos(v[1]) * cos(v[3]) * sin((v[4] - v[2]) / 2) ^ 2))),
                'bearing': atan2(sin(v[4] - v[2]) * cos(v[3]),
                    cos(v[1]) * sin(v[3]) - sin(v[1]) * cos(v[3]) * cos(v[4] - v[2]))
            }) AS legs
    FROM stretches s
    JOIN located_places p ON p.lat BETWEEN degrees(lat_a) - 1 AND degrees(lat_a) + 1
    WHERE to_mile IS NOT NULL
), measured AS (
    SELECT *, legs[2].bearing - legs[1].bearing AS turn,
        atan2(sin(legs[2].apart) * cos(turn), cos(legs[2].apart)) AS along,
        floor(0.5 + 6371000 * if(along > 0 AND along < legs[1].apart,
            abs(asin(sin(legs[2].apart) * sin(turn))),
            least(legs[2].apart, legs[3].apart)))::BIGINT AS distance_m
    FROM angles WHERE floor(0.5 + 6371000 * legs[1].apart) <= 25000
)
SELECT place_id, state, locality, highway, from_mile, to_mile, distance_m
FROM measured WHERE distance_m <= 5000
QUALIFY row_number() OVER (
    PARTITION BY place_id ORDER BY distance_m, state, locality, highway, from_mile) = 1
