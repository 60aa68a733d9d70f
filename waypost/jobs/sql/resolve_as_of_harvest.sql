-- uses: lookup_results
SELECT site_id, state_code, line_no,
    CASE
        WHEN coalesce(r.address, '') = '' THEN 'invalid_address'
        WHEN complete THEN 'place'
        ELSE 'not_found'
    END AS outcome,
    lookup_id, if(complete, lat, NULL) AS lat, if(complete, lng, NULL) AS lng,
    if(complete, county, NULL) AS county, if(complete, state, NULL) AS state
FROM detail_records r
LEFT JOIN (SELECT * FROM lookup_results WHERE status <> 'no_answer' AND address <> '') l
    ON l.address = r.address AND epoch_us(requested_at) <= epoch_us(harvested_at) + 86400000000
QUALIFY row_number() OVER (
    PARTITION BY site_id, state_code, line_no ORDER BY requested_at DESC, lookup_id DESC) = 1
