-- uses: graded_addresses, outline_distances, containing_features
SELECT a.id, bairro_original, bairro_coordenada,
    IF(count(f.id) > 0 OR min(metres) < 0.001, 0, min(metres)) AS distance_m,
    distance_m <= 200 AS near_miss
FROM graded_addresses a
JOIN outline_distances d ON d.id = a.id
LEFT JOIN containing_features f ON f.id = a.id AND f.official AND f.name = bairro_original
WHERE verdict = 'BAIRRO DIVERGENTE'
GROUP BY a.id, bairro_original, bairro_coordenada
