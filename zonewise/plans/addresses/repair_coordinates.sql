-- uses: graded_addresses, boundary_edges, boundary_rings, boundary_features
WITH outside AS (
    SELECT id, latitude, longitude FROM graded_addresses WHERE verdict = 'FORA DE CURITIBA'
), attempts AS (
    SELECT id, 1 AS attempt, 'swapped' AS repair, longitude AS y, latitude AS x FROM outside
    UNION ALL SELECT id, 2, 'sign', -abs(latitude), -abs(longitude) FROM outside
    UNION ALL SELECT id, 3, 'scale', latitude / 1000000, longitude / 1000000 FROM outside
), met AS (
    SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
    FROM attempts JOIN boundary_edges ON y BETWEEN y1 AND y2 WHERE isfinite(x)
), rings AS (
    SELECT id, attempt, repair, x, y, camada, objectid, ring, count_if(side > 0 AND y < y2) % 2 = 1 AS odd,
        bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_ring
    FROM met GROUP BY ALL
), inside AS (
    SELECT id, attempt, repair, x, y, camada, objectid, polygon FROM rings JOIN boundary_rings USING (camada, objectid, ring)
    WHERE odd OR on_ring GROUP BY ALL HAVING NOT bool_or(hole OR on_ring)
), repaired AS (
    SELECT DISTINCT ON (id) id, repair, x, y, name
    FROM inside JOIN boundary_features USING (camada, objectid) WHERE official ORDER BY id, attempt, objectid
)
SELECT id, coalesce(repair, 'none') AS repair, y AS latitude, x AS longitude, name AS bairro_coordenada
FROM outside LEFT JOIN repaired USING (id)
