-- One uncleaned record per current listing entry.
-- uses: current_entries, page_fields
SELECT e.site_id, state_code, line_no, url, p.fetch_id IS NOT NULL AS has_page,
    coalesce(name, '') AS name, coalesce(address, '') AS address
FROM current_entries e LEFT JOIN page_fields p USING (url)
