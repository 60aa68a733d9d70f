-- uses: resolved_records
WITH urls AS (
    SELECT url, list_sort(list(DISTINCT state_code)) AS listed_in, count(*) AS records
    FROM detail_records WHERE url <> '' GROUP BY url HAVING len(listed_in) > 1
), homes AS (
    SELECT url,
        first(state ORDER BY harvested_at DESC, site_id DESC, state_code DESC, line_no DESC)
            AS state
    FROM resolved_records WHERE state IS NOT NULL GROUP BY url
)
SELECT url, listed_in, records, state,
    (SELECT min(state_code) FROM state_codes
     WHERE state_name = state AND list_contains(listed_in, state_code)) AS home_code
FROM urls LEFT JOIN homes USING (url)
