-- uses: year_incidents
SELECT bairro, row_number() OVER (PARTITION BY bairro ORDER BY count(*) DESC, enderecoid)::INTEGER AS position, enderecoid,
    count(*) AS incidents, count(*) FILTER (tipo_ocorrencia = 'Crime') AS crimes, max(data_ocorrencia) AS last_day
FROM year_incidents WHERE objectid IS NOT NULL GROUP BY bairro, enderecoid QUALIFY position <= 10
