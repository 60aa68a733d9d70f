-- The first edition of the catalogue.
-- uses: distinct_places with early_fetches as crawl_pages with early_lookups as geocode_responses
SELECT * FROM distinct_places
