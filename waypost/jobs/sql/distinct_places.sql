-- The built catalogue with one place per site, state and link.
-- uses: build_catalog
SELECT site_id, state_code, link,
    struct_pack(name, formatted_address, lat, lng, types, county, state) AS place
FROM build_catalog WHERE outcome = 'place'
QUALIFY row_number() OVER (PARTITION BY site_id, state_code, link ORDER BY line_no) = 1
