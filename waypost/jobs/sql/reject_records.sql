-- uses: resolved_records
SELECT site_id, state_code, line_no, record_no, coalesce(address, '') AS address,
    if(address <> '', 'not_found', 'invalid_address') AS reason
FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, state_code ORDER BY line_no) AS record_no
    FROM detail_records
)
ANTI JOIN resolved_records USING (site_id, state_code, line_no)
