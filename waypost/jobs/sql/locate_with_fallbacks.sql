-- uses: resolved_answers, lookup_results, match_misspelt_addresses, locate_rejects_by_town
WITH last_resolved AS (
    SELECT * FROM lookup_results WHERE status = 'resolved'
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY requested_at DESC, lookup_id DESC) = 1
)
SELECT site_id, state_code, line_no,
    CASE
        WHEN answer.lat IS NOT NULL THEN 'answer'
        WHEN earlier.lat IS NOT NULL THEN 'earlier_answer'
        WHEN respelt.lat IS NOT NULL THEN 'respelt'
        WHEN middle.lat IS NOT NULL THEN 'town'
        ELSE 'unlocated'
    END AS method,
    coalesce(answer.lat, earlier.lat, respelt.lat, middle.lat) AS lat,
    coalesce(answer.lng, earlier.lng, respelt.lng, middle.lng) AS lng
FROM detail_records r
LEFT JOIN locate_rejects_by_town middle USING (site_id, state_code, line_no)
LEFT JOIN resolved_answers answer ON answer.address = nullif(r.address, '')
LEFT JOIN last_resolved earlier ON earlier.address = nullif(r.address, '')
LEFT JOIN match_misspelt_addresses respelt ON respelt.address = r.address
