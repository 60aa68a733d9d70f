WITH counted AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS n
    FROM crawl_pages WHERE status IN (200, 404, 410)
), urls AS (
    SELECT url AS link, arg_max(status, n) AS last_status,
        max(fetched_at) FILTER (status = 200) AS last_ok_at,
        min(fetched_at) FILTER (n > last_ok) AS dead_since
    FROM (SELECT *, max(if(status = 200, n, 0)) OVER (PARTITION BY url) AS last_ok FROM counted)
    GROUP BY url
)
SELECT place_id, link, last_status AS status, last_ok_at, dead_since
FROM catalog_places JOIN urls USING (link) WHERE last_status <> 200
