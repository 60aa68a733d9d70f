-- The downloads that the first edition of the catalogue is built from.
SELECT * FROM crawl_pages WHERE fetched_at < TIMESTAMPTZ '2025-05-01 00:00:00+00'
