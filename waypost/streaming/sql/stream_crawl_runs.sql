WITH gaps AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at))
        OVER (PARTITION BY site_id ORDER BY fetched_at, fetch_id) AS gap
    FROM (SELECT DISTINCT fetch_id, site_id, url, fetched_at, status FROM crawl_pages)
), runs AS (
    SELECT *, sum(if(gap > 1800000000, 1, 0))
        OVER (PARTITION BY site_id ORDER BY fetched_at, fetch_id) AS run
    FROM gaps
)
SELECT site_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS fetches,
    count(*) FILTER (status IS NULL OR status >= 400) AS failures,
    last(url ORDER BY fetched_at, fetch_id) AS last_url
FROM runs GROUP BY site_id, run
