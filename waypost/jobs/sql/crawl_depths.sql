-- uses: latest_pages, page_links, listing_urls
WITH RECURSIVE reached (url, depth) USING KEY (url) AS (
    SELECT url, 0 FROM latest_pages WHERE url IN (SELECT listing_url FROM listing_urls)
    UNION ALL
    SELECT DISTINCT dst, depth + 1 FROM reached JOIN page_links ON src = url
    WHERE dst NOT IN (SELECT url FROM recurring.reached)
)
SELECT url, depth FROM latest_pages LEFT JOIN reached USING (url)
