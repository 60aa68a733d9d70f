-- uses: reject_records, resolved_answers
WITH towns AS (
    SELECT list_filter(components, lambda c: list_contains(c.types, 'locality'))[-1].long_name
            AS town,
        state AS state_name, count(*) AS donors,
        list_sort(list(lat))[(count(*) + 1) // 2] AS lat,
        list_sort(list(lng))[(count(*) + 1) // 2] AS lng
    FROM resolved_answers GROUP BY town, state
)
SELECT site_id, state_code, line_no, town, coalesce(donors, 0) AS donors, lat, lng
FROM (SELECT *, trim(string_split(address, ',')[-2], ' ') AS town FROM reject_records)
LEFT JOIN state_codes USING (state_code)
LEFT JOIN towns USING (town, state_name)
WHERE reason = 'not_found'
