-- uses: build_catalog, harvested_records, listing_snapshots
SELECT state_code,
    (SELECT count(*) FROM listing_snapshots l WHERE is_current AND l.state_code = s.state_code)
        AS listing_pages,
    count(outcome) AS entries,
    count(*) FILTER (has_page) AS with_page,
    count(*) FILTER (outcome <> 'invalid_address') AS addressed,
    count(*) FILTER (outcome = 'place') AS places,
    count(county) AS with_county,
    places / nullif(entries, 0) AS place_rate
FROM state_codes s
LEFT JOIN build_catalog USING (state_code)
LEFT JOIN harvested_records USING (site_id, state_code, line_no)
GROUP BY s.state_code
