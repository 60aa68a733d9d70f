-- uses: carried_areas
SELECT site_id, state_code, line_no,
    if(last_county IS NULL OR last_state IS NULL, 'dropped', 'inherited') AS effect,
    last_county AS county, last_state AS state,
    if(c.county IS NULL, county_line, NULL) AS county_from,
    if(c.state IS NULL, state_line, NULL) AS state_from
FROM carried_areas c
WHERE complete AND (c.county IS NULL OR c.state IS NULL)
