-- uses: resolved_records
SELECT site_id, state_code, line_no, name, formatted_address, lat, lng, types, county, state, link
FROM resolved_records
