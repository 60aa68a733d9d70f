-- uses: current_entries
SELECT url, if(page_at IS NULL, 'missing', 'stale') AS reason, entries, listed_at, page_at,
    coalesce(attempts, 0) AS attempts
FROM (
    SELECT url, count(*) AS entries, max(fetched_at) AS listed_at FROM current_entries GROUP BY url
)
LEFT JOIN (
    SELECT url, max(fetched_at) FILTER (status = 200) AS page_at,
        count(DISTINCT fetch_id) AS attempts
    FROM crawl_pages GROUP BY url
) USING (url)
WHERE page_at IS NULL OR epoch_us(listed_at) - epoch_us(page_at) > 720 * 3600000000
