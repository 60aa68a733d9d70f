-- uses: located_places
SELECT * FROM (
    SELECT place_id, unnest([
        if(trim(name, ' ') <> '', NULL, 'no_name'),
        if(trim(formatted_address, ' ') <> '', NULL, 'no_address'),
        if(trim(link, ' ') <> '', NULL, 'no_link'),
        if(place_id IN (SELECT place_id FROM located_places), NULL, 'bad_point'),
        if(county IS NULL OR state IS NULL, 'no_area', NULL),
        if(state IS NULL OR state IN (SELECT state_name FROM state_codes), NULL, 'unknown_state'),
        if(trim(link, ' ') <> '' AND age > 1, 'repeated_link', NULL)
    ]) AS rule
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY link ORDER BY published_at DESC, place_id DESC) AS age
        FROM catalog_places
    )
)
WHERE rule IS NOT NULL
