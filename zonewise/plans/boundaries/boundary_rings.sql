-- The polygon that each ring belongs to. A ring straight after an opening bracket begins a polygon; the others are holes.
WITH brackets AS (
    SELECT camada, objectid, regexp_extract_all(geometry_wkt, '([(,])\s*\([^()]+\)', 1) AS before FROM dim_geometria
), rings AS (
    SELECT camada, objectid, generate_subscripts(before, 1) AS ring, unnest(before) = ',' AS hole FROM brackets
)
SELECT *, count_if(NOT hole) OVER (PARTITION BY camada, objectid ORDER BY ring) AS polygon FROM rings
