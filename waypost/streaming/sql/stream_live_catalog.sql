-- uses: record_outcomes
SELECT link, outcome, address, name, formatted_address, lat, lng, types, county, state
FROM record_outcomes WHERE link <> ''
QUALIFY row_number() OVER (
    PARTITION BY link ORDER BY harvested_at DESC, site_id DESC, state_code DESC, line_no DESC) = 1
