-- Every edge, directed northwards or else eastwards.
-- uses: boundary_vertices
SELECT a.camada, a.objectid, a.ring, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
FROM boundary_vertices a JOIN boundary_vertices b USING (camada, objectid, ring)
WHERE b.vertex IN (a.vertex - 1, a.vertex + 1) AND (a.y, a.x) < (b.y, b.x)
