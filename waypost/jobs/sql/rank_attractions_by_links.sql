-- uses: page_fields, page_links
WITH RECURSIVE nodes AS (
    SELECT url, name, count(*) OVER () AS pages,
        (SELECT count(*) FROM page_links WHERE src = url) AS out_links,
        (SELECT count(*) FROM page_links WHERE dst = url) AS in_links
    FROM page_fields
), scores AS (
    SELECT 0 AS step, url, out_links, 1 / pages AS score FROM nodes
    UNION ALL
    SELECT step + 1, url, nodes.out_links, 0.15 / pages + 0.85 * coalesce(inflow, 0)
        + 0.85 * sum(if(nodes.out_links = 0, score, 0)) OVER () / pages
    FROM scores JOIN nodes USING (url)
    LEFT JOIN (
        SELECT dst, sum(score / out_links) AS inflow
        FROM scores JOIN page_links ON src = url GROUP BY dst
    ) ON dst = url
    WHERE step < 20
)
SELECT url, name, in_links, score FROM scores JOIN nodes USING (url) WHERE step = 20
