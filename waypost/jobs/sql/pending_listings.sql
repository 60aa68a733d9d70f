-- uses: listing_urls, ok_fetches
SELECT site_id, state_code, state_no, listing_url,
    listing_url IN (SELECT url FROM ok_fetches) AS has_page
FROM listing_urls ANTI JOIN saved_listings USING (site_id, state_code)
