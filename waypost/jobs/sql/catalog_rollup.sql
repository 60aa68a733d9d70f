-- uses: resolved_records
SELECT
    CASE grouping(state, county) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'all' END AS level,
    state, county, count(*) AS places, count(DISTINCT nullif(link, '')) AS links,
    count(DISTINCT formatted_address) AS addresses, count(DISTINCT site_id) AS sites
FROM resolved_records GROUP BY ROLLUP (state, county)
