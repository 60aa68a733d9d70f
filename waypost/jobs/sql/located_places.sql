-- The published places with a valid point.
SELECT * FROM catalog_places
WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND (lat <> 0 OR lng <> 0)
