-- uses: resolved_records
SELECT link,
    CASE
        WHEN NOT is_fresh THEN 'kept'
        WHEN bool_and(is_fresh) OVER (PARTITION BY link) THEN 'inserted'
        ELSE 'updated'
    END AS action,
    site_id, state_code, name, formatted_address, lat, lng, types, county, state, as_of
FROM (
    SELECT *, published_at AS as_of, false AS is_fresh FROM catalog_places
    UNION ALL BY NAME
    SELECT *, harvested_at AS as_of, true AS is_fresh FROM resolved_records
)
WHERE link <> ''
QUALIFY row_number() OVER (
    PARTITION BY link
    ORDER BY as_of DESC, is_fresh DESC, place_id DESC, site_id DESC, state_code DESC, line_no DESC
) = 1
