-- Every lookup once, with the elements of its response if that is a JSON array.
SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS items
FROM (
    SELECT DISTINCT *, CASE WHEN json_valid(response) THEN response END AS document
    FROM geocode_responses
)
