-- The road survey, to be read as a geocoder log.
SELECT * FROM road_responses
