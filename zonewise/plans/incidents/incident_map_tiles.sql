-- uses: year_incidents
WITH zoomed AS (
    SELECT latitude, longitude, tipo_ocorrencia, unnest(range(10, 17))::INTEGER AS zoom FROM year_incidents WHERE objectid IS NOT NULL
), tiled AS (
    SELECT *, floor(2 ** zoom * (longitude + 180) / 360)::INTEGER AS tile_x,
        floor(2 ** zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2)::INTEGER AS tile_y,
        count(*) OVER (PARTITION BY zoom, tile_x, tile_y, tipo_ocorrencia) AS of_type
    FROM zoomed
)
SELECT zoom, tile_x, tile_y, count(*) AS incidents, avg(latitude) AS latitude, avg(longitude) AS longitude,
    first(tipo_ocorrencia ORDER BY of_type DESC, tipo_ocorrencia) AS top_type
FROM tiled GROUP BY zoom, tile_x, tile_y
