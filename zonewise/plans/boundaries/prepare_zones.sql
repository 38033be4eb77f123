-- uses: boundary_features, boundary_vertices
SELECT camada, objectid, name, official,
    len(regexp_extract_all(any_value(geometry_wkt), '\(\s*\(\s*[^(\s]'))::INTEGER AS polygons,
    (count(DISTINCT ring) - polygons)::INTEGER AS holes,
    count(vertex)::INTEGER AS vertices,
    min(x) AS min_lon, min(y) AS min_lat, max(x) AS max_lon, max(y) AS max_lat
FROM boundary_features LEFT JOIN boundary_vertices USING (camada, objectid)
WHERE geometry_wkt IS NOT NULL
GROUP BY camada, objectid, name, official
