-- Every candidate of every lookup, flattened.
-- uses: lookup_arrays
SELECT lookup_id, position,
    item ->> 'formatted_address' AS formatted_address,
    try_cast((item -> '$.geometry.location.lat')::VARCHAR AS DOUBLE) AS lat,
    try_cast((item -> '$.geometry.location.lng')::VARCHAR AS DOUBLE) AS lng,
    from_json(item -> 'types', '["VARCHAR"]') AS types,
    from_json(item -> 'address_components', '[{"long_name": "VARCHAR", "types": ["VARCHAR"]}]')
        AS components,
    list_filter(components, lambda c:
        contains(array_to_string(c.types, ' '), 'administrative_area_level_2'))[-1].long_name
        AS county,
    list_filter(components, lambda c:
        contains(array_to_string(c.types, ' '), 'administrative_area_level_1'))[-1].long_name
        AS state,
    lat IS NOT NULL AND lng IS NOT NULL AND types IS NOT NULL AND components IS NOT NULL AS located,
    located AND formatted_address IS NOT NULL AS complete
FROM (
    SELECT lookup_id, generate_subscripts(items, 1) AS position, unnest(items) AS item
    FROM lookup_arrays
)
