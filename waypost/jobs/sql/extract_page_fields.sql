-- uses: page_fields
SELECT url, name, address FROM page_fields
