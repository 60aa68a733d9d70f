-- uses: page_fields
SELECT e.site_id, state_code, line_no, url,
    coalesce(name, '') AS name, coalesce(address, '') AS address
FROM (
    SELECT *, base_url || string_split(string_split(entry, '<a href="')[-1], '">')[1] AS url
    FROM saved_listings JOIN guide_sites USING (site_id)
) e
LEFT JOIN page_fields USING (url)
