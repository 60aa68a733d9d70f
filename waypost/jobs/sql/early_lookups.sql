-- The lookups that the first edition of the catalogue is built from.
SELECT * FROM geocode_responses WHERE requested_at < TIMESTAMPTZ '2025-05-01 00:00:00+00'
