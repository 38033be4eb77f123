-- uses: graded_addresses
SELECT sistema, bairro, count(*) AS addresses,
    count(*) FILTER (verdict = 'OK') AS ok,
    count(*) FILTER (verdict = 'BAIRRO DIVERGENTE') AS divergent,
    count(*) FILTER (verdict = 'FORA DE CURITIBA') AS outside,
    count(*) FILTER (verdict = 'SEM COORDENADA') AS no_coordinate,
    divergent / nullif(ok + divergent, 0) AS divergence_rate
FROM graded_addresses GROUP BY sistema, bairro
