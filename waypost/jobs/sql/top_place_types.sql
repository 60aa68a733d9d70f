WITH typed AS (
    SELECT state, state_size, catalog_size, unnest(list_distinct(types)) AS place_type
    FROM (
        SELECT *, count(*) OVER (PARTITION BY state) AS state_size, count(*) OVER () AS catalog_size
        FROM catalog_places WHERE state IS NOT NULL
    )
)
SELECT state,
    row_number() OVER (PARTITION BY state ORDER BY places DESC, place_type)::INTEGER AS type_rank,
    place_type, places, places / state_size AS share,
    share / (sum(places) OVER (PARTITION BY place_type) / catalog_size) AS lift
FROM (SELECT *, count(*) AS places FROM typed GROUP BY ALL)
QUALIFY type_rank <= 5
