-- Each URL's latest successful download.
-- uses: ok_fetches
SELECT * FROM ok_fetches
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
