-- uses: early_places, distinct_places
SELECT site_id, state_code, link,
    CASE WHEN o.place IS NULL THEN 'insert' WHEN n.place IS NULL THEN 'delete' ELSE 'update' END
        AS change,
    unnest(coalesce(n.place, o.place))
FROM early_places o FULL JOIN distinct_places n USING (site_id, state_code, link)
WHERE o.place IS DISTINCT FROM n.place
