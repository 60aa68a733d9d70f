-- uses: fetch_fields, attraction_history
WITH watched AS (
    SELECT url, last(site_id ORDER BY fetched_at, fetch_id) AS site_id,
        (SELECT count(*) - 1 FROM attraction_history h WHERE h.url = f.url) AS changes,
        max(fetched_at) AS last_seen_at,
        (SELECT max(fetched_at) FROM crawl_pages c WHERE c.url = f.url AND status IN (404, 410))
            AS gone_at,
        (floor(epoch(max(fetched_at))) - floor(epoch(min(fetched_at)))) / 86400 AS days_watched
    FROM fetch_fields f
    WHERE NOT ends_with(url, '/all') AND (name <> '' OR address <> '') GROUP BY url
), rates AS (
    SELECT *, (sum(changes) OVER site + 1) / (sum(days_watched) OVER site + 365) AS site_rate,
        ((SELECT floor(epoch(max(fetched_at))) FROM crawl_pages)
            - floor(epoch(greatest(last_seen_at, gone_at)))) / 86400 AS days_old
    FROM watched WINDOW site AS (PARTITION BY site_id)
)
SELECT url, site_id, changes, last_seen_at, coalesce(gone_at > last_seen_at, false) AS gone,
    (days_watched + 365) / (changes + 365 * site_rate) AS days_per_change,
    1 - exp(-days_old / days_per_change) AS stale_chance
FROM rates
