-- uses: located_places
SELECT zoom,
    greatest(0, least(n - 1, floor(n * (lng + 180) / 360)))::INTEGER AS tile_x,
    greatest(0, least(n - 1, floor(n * (1 - asinh(tan(radians(lat))) / pi()) / 2)))::INTEGER
        AS tile_y,
    count(*) AS places, avg(lat) AS mean_lat, avg(lng) AS mean_lng
FROM (SELECT *, pow(2, zoom) AS n FROM (SELECT *, unnest([4, 8, 12]) AS zoom FROM located_places))
GROUP BY ALL
