-- uses: extract_listings
SELECT site_id, state_code, line_no, entry, 'saved' AS origin FROM saved_listings
UNION ALL
SELECT *, 'extracted' FROM extract_listings ANTI JOIN saved_listings USING (site_id, state_code)
