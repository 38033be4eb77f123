-- uses: dated_incidents
SELECT date_trunc('hour', created) AS hour_start, bairro_coordenada AS bairro, count(*) AS incidents,
    count(*) FILTER (verdict = 'BAIRRO DIVERGENTE') AS divergent
FROM dated_incidents GROUP BY hour_start, bairro_coordenada
