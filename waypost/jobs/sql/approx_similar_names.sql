WITH names AS (
    SELECT DISTINCT state, county, lower(regexp_replace(name, '[^A-Za-z0-9]', '', 'g')) AS key
    FROM catalog_places
), keys AS (
    SELECT *, list_distinct(list_transform(range(1, length(key) - 1), lambda i: substr(key, i, 3)))
        AS grams
    FROM names WHERE length(key) >= 3
)
SELECT state, county, a.key AS key_a, b.key AS key_b,
    len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
FROM keys a JOIN keys b USING (state, county)
WHERE a.key < b.key AND similarity >= 0.7
