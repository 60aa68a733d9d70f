-- uses: page_fields, current_entries
SELECT url, site_id, name, address, fetched_at
FROM page_fields ANTI JOIN current_entries USING (url)
WHERE trim(address, ' ') <> ''
