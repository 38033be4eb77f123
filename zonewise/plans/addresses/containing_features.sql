-- The features that strictly contain each address, by a ray cast eastwards over the edges of each ring.
-- uses: clean_addresses, boundary_edges, boundary_rings, boundary_features
WITH met AS (
    SELECT id, camada, objectid, ring,
        (x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1) AS side,
        side > 0 AND latitude < y2 AS crossed,
        side = 0 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2) AS touched
    FROM clean_addresses JOIN boundary_edges ON latitude BETWEEN y1 AND y2
    WHERE isfinite(longitude)
), rings AS (
    SELECT id, camada, objectid, ring, count_if(crossed) % 2 = 1 AS odd, bool_or(touched) AS on_ring FROM met GROUP BY ALL
), inside AS (
    SELECT DISTINCT id, camada, objectid FROM rings JOIN boundary_rings USING (camada, objectid, ring)
    WHERE odd OR on_ring GROUP BY id, camada, objectid, polygon HAVING NOT bool_or(hole OR on_ring)
)
SELECT id, camada, objectid, name, neighbourhood, official FROM inside JOIN boundary_features USING (camada, objectid)
