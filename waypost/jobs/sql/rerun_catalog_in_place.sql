-- uses: geocode_detail_files with cleaned_state_lines as detail_lines
SELECT state_code, row_number() OVER (PARTITION BY state_code ORDER BY line_no) AS row_no,
    name, formatted_address, lat, lng, types, county, state, link
FROM geocode_detail_files
