-- uses: year_incidents, graded_addresses
WITH units AS (
    SELECT unidadeid, bairro, latitude, longitude
    FROM (SELECT unidadeid, min(enderecoid) AS id FROM vagaporunidade GROUP BY ALL) JOIN graded_addresses USING (id)
    WHERE unidadeid IS NOT NULL AND objectid IS NOT NULL
), near AS (
    SELECT unidadeid, tipo_ocorrencia, data_ocorrencia
    FROM units u JOIN year_incidents i ON i.latitude BETWEEN u.latitude - 0.002 AND u.latitude + 0.002
    WHERE ((i.longitude - u.longitude) * 100500) ** 2 + ((i.latitude - u.latitude) * 110800) ** 2 <= 200 ** 2
)
SELECT unidadeid, bairro, count(data_ocorrencia) AS incidents, count(*) FILTER (tipo_ocorrencia = 'Crime') AS crimes,
    max(data_ocorrencia) AS last_day
FROM units LEFT JOIN near USING (unidadeid) GROUP BY ALL
