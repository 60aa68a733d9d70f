-- The distinct links between current pages.
-- uses: latest_pages
SELECT DISTINCT url AS src, base_url || path AS dst
FROM (
    SELECT url, base_url, unnest(regexp_extract_all(html, '<a href="([^"]*)"', 1)) AS path
    FROM latest_pages JOIN guide_sites USING (site_id)
)
WHERE starts_with(path, '/') AND dst <> src AND dst IN (SELECT url FROM latest_pages)
