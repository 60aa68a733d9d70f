-- uses: lookup_results
WITH calls AS (
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY requested_at, lookup_id) AS call_no
    FROM lookup_results WHERE status = 'resolved'
)
SELECT b.lookup_id, b.address, b.requested_at, a.lookup_id AS previous_id,
    round(2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat))
        * pow(sin(radians(b.lng - a.lng) / 2), 2)
    ))))::BIGINT AS moved_m,
    coalesce(a.county <> b.county OR a.state <> b.state, false) AS area_changed
FROM calls a JOIN calls b ON a.address = b.address AND a.call_no + 1 = b.call_no
WHERE moved_m > 1000 OR area_changed
