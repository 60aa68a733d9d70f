-- uses: resolved_records, lookup_candidates
SELECT site_id, state_code, line_no, link, state_name AS listed_state, r.state,
    c.position::INTEGER AS alt_position, c.lat AS alt_lat, c.lng AS alt_lng
FROM resolved_records r
JOIN state_codes USING (state_code)
LEFT JOIN lookup_candidates c ON c.lookup_id = r.lookup_id AND c.complete AND c.state = state_name
WHERE r.state <> state_name
QUALIFY row_number() OVER (PARTITION BY site_id, state_code, line_no ORDER BY c.position) = 1
