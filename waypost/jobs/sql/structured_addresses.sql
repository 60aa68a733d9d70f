-- uses: resolved_records
SELECT site_id, state_code, line_no, link,
    list_filter(components, lambda c: list_contains(c.types, 'street_number'))[-1].long_name
        AS street_number,
    list_filter(components, lambda c: list_contains(c.types, 'route'))[-1].long_name AS route,
    list_filter(components, lambda c: list_contains(c.types, 'locality'))[-1].long_name AS locality,
    list_filter(components, lambda c: list_contains(c.types, 'postal_code'))[-1].long_name
        AS postal_code
FROM resolved_records
