WITH RECURSIVE last_fetch AS (
    SELECT url, status, if(status BETWEEN 300 AND 399, redirect_to, NULL) AS target FROM crawl_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
), walk AS (
    SELECT url, target AS reached, 1 AS hops FROM last_fetch WHERE target IS NOT NULL
    UNION ALL
    SELECT walk.url, target, hops + 1 FROM walk JOIN last_fetch ON last_fetch.url = reached
    WHERE target IS NOT NULL AND hops < 20
)
SELECT walk.url,
    CASE
        WHEN target IS NOT NULL THEN 'endless'
        WHEN last_fetch.url IS NULL THEN 'unfetched'
        WHEN status = 200 THEN 'page'
        ELSE 'failed'
    END AS outcome,
    if(target IS NULL, reached, NULL) AS final_url, if(target IS NULL, hops, NULL) AS hops
FROM walk LEFT JOIN last_fetch ON last_fetch.url = reached
WHERE target IS NULL OR walk.hops = 20
