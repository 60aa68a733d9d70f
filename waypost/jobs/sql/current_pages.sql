-- uses: latest_pages
SELECT url, fetch_id, site_id, fetched_at, coalesce(length(html), 0) AS html_chars, fetches
FROM latest_pages
JOIN (SELECT url, count(DISTINCT fetch_id) AS fetches FROM crawl_pages GROUP BY url) USING (url)
