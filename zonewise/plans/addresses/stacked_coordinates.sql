-- uses: graded_addresses
SELECT latitude + 0 AS latitude, longitude + 0 AS longitude, count(*) AS addresses,
    count(DISTINCT cep) AS postal_codes, count(DISTINCT bairro_chave) AS typed_names, bairro_coordenada
FROM graded_addresses WHERE isfinite(latitude) AND isfinite(longitude)
GROUP BY ALL HAVING postal_codes >= 5
