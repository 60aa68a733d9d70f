-- uses: resolve_places_carry_forward with read_detail_files as detail_records
SELECT * REPLACE (
    '[' || coalesce(array_to_string(list_transform(types, lambda t: '''' || t || ''''), ', '), '')
    || ']' AS types
)
FROM resolve_places_carry_forward
