SELECT state_code, row_number() OVER (PARTITION BY state_code ORDER BY place_id) AS row_no,
    coalesce(name, '') AS name, coalesce(formatted_address, '') AS formatted_address, lat, lng,
    if(types IS NULL, '', '[' || coalesce(
        array_to_string(list_transform(types, lambda t: '''' || t || ''''), ', '), '') || ']')
        AS types,
    coalesce(county, '') AS county, coalesce(state, '') AS state, coalesce(link, '') AS link
FROM catalog_places
