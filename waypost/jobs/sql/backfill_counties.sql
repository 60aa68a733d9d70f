-- uses: close_pairs
WITH donations AS (
    SELECT p.place_id, d.place_id AS donor_id, d.county, d.state, distance_m
    FROM catalog_places p
    JOIN close_pairs USING (place_id)
    JOIN catalog_places d ON d.place_id = other_id
    WHERE p.county IS NULL AND d.county IS NOT NULL AND d.state = coalesce(p.state, d.state)
    QUALIFY row_number() OVER (PARTITION BY p.place_id ORDER BY distance_m, d.place_id) = 1
)
SELECT place_id, donor_id, d.county, coalesce(d.state, p.state) AS state, distance_m
FROM catalog_places p LEFT JOIN donations d USING (place_id)
WHERE p.county IS NULL
