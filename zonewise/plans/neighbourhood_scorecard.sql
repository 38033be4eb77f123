-- uses: boundary_features, incident_mart, childcare_mart
WITH areas AS (
    SELECT name AS bairro, sum(shape_area) / 1000000 AS area_km2 FROM boundary_features WHERE official GROUP BY name
), records AS (
    SELECT bairro, atendimento_id, tipo_ocorrencia FROM incident_mart
    UNION ALL BY NAME SELECT bairro, criancaid, situacao FROM childcare_mart
)
SELECT bairro, area_km2, count(DISTINCT atendimento_id) AS incidents,
    count(DISTINCT atendimento_id) FILTER (tipo_ocorrencia = 'Crime') AS crimes,
    IF(area_km2 > 0, incidents / area_km2, NULL) AS incidents_per_km2,
    count(DISTINCT criancaid) FILTER (situacao = 'fila_ativa') AS queued_children,
    count(DISTINCT criancaid) FILTER (situacao <> 'fila_ativa') AS voucher_children
FROM areas LEFT JOIN records USING (bairro) GROUP BY bairro, area_km2
