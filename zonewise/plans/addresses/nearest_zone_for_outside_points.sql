-- uses: graded_addresses, outline_distances
WITH near AS (
    SELECT d.*, min(metres) OVER (PARTITION BY id) AS nearest
    FROM outline_distances d JOIN graded_addresses USING (id) WHERE verdict = 'FORA DE CURITIBA'
)
SELECT id, min(zone) AS objectid, arg_min(name, zone) AS bairro_coordenada, IF(nearest < 0.001, 0, nearest) AS distance_m
FROM near WHERE nearest <= 500 AND metres <= nearest + 0.001 GROUP BY id, nearest
