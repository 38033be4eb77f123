-- uses: graded_addresses
WITH corrections AS (SELECT id, bairro_coordenada FROM graded_addresses WHERE verdict = 'BAIRRO DIVERGENTE')
SELECT id, coalesce(bairro_coordenada, e.bairro) AS bairro,
    IF(bairro_coordenada IS NULL, NULL, e.bairro) AS previous_bairro,
    bairro_coordenada IS NOT NULL AS corrected, cep, latitude, longitude
FROM endereco e LEFT JOIN corrections USING (id)
