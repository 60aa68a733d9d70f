-- The name and address on each URL's latest successful download.
-- uses: fetch_fields
SELECT * FROM fetch_fields
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
