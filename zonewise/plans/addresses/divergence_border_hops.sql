-- uses: graded_addresses, boundary_edges, boundary_features
WITH RECURSIVE zones AS (
    SELECT camada, objectid, name FROM boundary_features WHERE official
), edges AS (
    SELECT * FROM boundary_edges JOIN zones USING (camada, objectid)
), neighbours AS MATERIALIZED (
    SELECT DISTINCT a.objectid AS here, b.objectid AS there FROM edges a JOIN edges b USING (x1, y1, x2, y2)
), walks AS (
    SELECT objectid AS start, objectid AS here, 0 AS hops FROM zones
    UNION
    SELECT start, there, hops + 1 FROM walks JOIN neighbours USING (here) WHERE hops < (SELECT count(*) FROM zones)
), fewest AS (
    SELECT start AS objectid, name AS bairro_original, min(hops) AS hops FROM walks JOIN zones ON here = zones.objectid GROUP BY ALL
)
SELECT id, objectid, bairro_original, bairro_coordenada, hops
FROM graded_addresses LEFT JOIN fewest USING (objectid, bairro_original)
WHERE mapped AND verdict = 'BAIRRO DIVERGENTE'
