WITH rings AS (
    SELECT camada, objectid, regexp_extract_all(geometry_wkt, '\(([^()]+)\)', 1) AS texts FROM dim_geometria
), points AS (
    SELECT camada, objectid, generate_subscripts(texts, 1) AS ring, string_split(unnest(texts), ',') AS pairs FROM rings
), numbers AS (
    SELECT camada, objectid, ring, generate_subscripts(pairs, 1) AS vertex, regexp_extract_all(unnest(pairs), '\S+') AS pair
    FROM points
)
SELECT camada, objectid, ring, vertex, pair[1]::DOUBLE AS x, pair[2]::DOUBLE AS y FROM numbers
