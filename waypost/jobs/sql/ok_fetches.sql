-- Every successful download, once.
SELECT DISTINCT * FROM crawl_pages WHERE status = 200
