-- uses: graded_addresses, repair_coordinates, nearest_zone_for_outside_points
-- uses: stacked_coordinates, fuzzy_match_typed_names
WITH trusted AS (
    SELECT * FROM graded_addresses ANTI JOIN stacked_coordinates USING (latitude, longitude)
), clear_codes AS (
    SELECT cep, bairro_coordenada AS by_code FROM trusted WHERE objectid IS NOT NULL GROUP BY cep, bairro_coordenada
    QUALIFY count(*) >= 3 AND count(*) / sum(count(*)) OVER (PARTITION BY cep) >= 0.8
), answers AS (
    SELECT id, bairro_coordenada AS bairro, 'coordinate' AS basis, 1 AS priority FROM trusted
    UNION ALL SELECT id, bairro_coordenada, 'repaired_coordinate', 2 FROM repair_coordinates SEMI JOIN trusted USING (id)
    UNION ALL SELECT id, bairro_coordenada, 'nearest_zone', 3 FROM nearest_zone_for_outside_points SEMI JOIN trusted USING (id)
    UNION ALL SELECT id, by_code, 'postal_code', 4 FROM graded_addresses JOIN clear_codes USING (cep)
    UNION ALL SELECT id, IF(mapped, bairro_original, suggested_name), 'typed', 5
    FROM graded_addresses LEFT JOIN fuzzy_match_typed_names USING (bairro_chave)
    UNION ALL SELECT id, NULL, 'none', 6 FROM endereco
)
SELECT DISTINCT ON (id) id, bairro, basis FROM answers WHERE bairro IS NOT NULL OR basis = 'none' ORDER BY id, priority
