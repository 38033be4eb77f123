-- uses: graded_addresses
SELECT cep, bairro_coordenada, count(*) AS addresses,
    count(*) / sum(count(*)) OVER (PARTITION BY cep) AS share,
    row_number() OVER (PARTITION BY cep ORDER BY count(*) DESC, bairro_coordenada) = 1 AS is_main
FROM graded_addresses WHERE objectid IS NOT NULL AND cep IS NOT NULL GROUP BY cep, bairro_coordenada
