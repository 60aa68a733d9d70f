-- uses: carried_areas
SELECT site_id, state_code, line_no, name, formatted_address, lat, lng, types,
    last_county AS county, last_state AS state, link
FROM carried_areas
WHERE complete AND last_county IS NOT NULL AND last_state IS NOT NULL
