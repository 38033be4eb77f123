SELECT camada, objectid, codigo, tipo, nome, fonte, shape_area, shape_len, geometry_wkt
FROM dim_geometria
QUALIFY row_number() OVER (PARTITION BY camada ORDER BY objectid) <= 5
