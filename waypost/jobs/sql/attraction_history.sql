-- uses: fetch_fields
WITH marked AS (
    SELECT *, [name, address] IS DISTINCT FROM
        lag([name, address]) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS starts
    FROM fetch_fields WHERE name <> '' OR address <> ''
), numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS version
    FROM marked
)
SELECT url, version::INTEGER AS version_no, name, address, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY url ORDER BY version) AS valid_to, count(*) AS fetches
FROM numbered GROUP BY url, version, name, address
