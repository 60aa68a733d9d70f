-- uses: snapshot_lines
SELECT url, site_id, state_code, fetch_id, fetched_at AS first_seen_at,
    max(fetched_at) OVER (PARTITION BY url) AS last_seen_at
FROM snapshot_lines WHERE entry IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, fetch_id, site_id, state_code) = 1
