-- Every successful download of a listing, numbered in time order.
-- uses: listing_urls, ok_fetches
SELECT l.site_id, state_code, base_url, fetch_id, fetched_at, html,
    row_number() OVER listing AS snapshot_no,
    lead(fetch_id) OVER listing IS NULL AS is_current
FROM listing_urls l JOIN ok_fetches ON url = listing_url
WINDOW listing AS (PARTITION BY l.site_id, state_code ORDER BY fetched_at, fetch_id)
