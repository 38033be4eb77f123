-- Metres from a divergent address to the zones of its typed name, and from an outside one to the zones close by.
-- uses: graded_addresses, boundary_edges, boundary_features
WITH edges AS (
    SELECT objectid AS zone, name, x1, y1, x2, y2 FROM boundary_edges JOIN boundary_features USING (camada, objectid) WHERE official
), pairs AS (
    SELECT id, longitude, latitude, edges.* FROM graded_addresses JOIN edges ON name = bairro_original
    WHERE verdict = 'BAIRRO DIVERGENTE'
    UNION ALL
    SELECT id, longitude, latitude, edges.* FROM graded_addresses JOIN edges ON latitude BETWEEN y1 - 0.005 AND y2 + 0.005
    WHERE verdict = 'FORA DE CURITIBA' AND abs(longitude) <= 360
), measured AS (
    SELECT id, zone, name,
        (longitude - x1) * 100500 AS px, (latitude - y1) * 110800 AS py, (x2 - x1) * 100500 AS ex, (y2 - y1) * 110800 AS ey,
        least(1, greatest(0, (px * ex + py * ey) / (ex * ex + ey * ey))) AS t
    FROM pairs
)
SELECT id, zone, name, min(sqrt((px - t * ex) ** 2 + (py - t * ey) ** 2)) AS metres FROM measured GROUP BY ALL
