-- uses: fetch_fields
SELECT *, coalesce(fetches >= 10 AND lag(fetches) OVER site >= 10 AND (
    2 * named * lag(fetches) OVER site < fetches * lag(named) OVER site
    OR 2 * addressed * lag(fetches) OVER site < fetches * lag(addressed) OVER site
), false) AS drifted
FROM (
    SELECT site_id, date_trunc('month', timezone('UTC', fetched_at))::DATE AS month,
        count(*) AS fetches, count(*) FILTER (name <> '') AS named,
        count(*) FILTER (address <> '') AS addressed
    FROM fetch_fields WHERE NOT ends_with(url, '/all') GROUP BY ALL
)
WINDOW site AS (PARTITION BY site_id ORDER BY month)
