-- uses: incident_mart
SELECT grouping(bairro, mes_ano, tipo_ocorrencia)::INTEGER AS level, bairro, mes_ano, tipo_ocorrencia,
    count(DISTINCT atendimento_id) AS incidents,
    count(DISTINCT atendimento_id) FILTER (status IN ('Aberto', 'Em Atendimento')) AS open_incidents
FROM incident_mart GROUP BY CUBE (bairro, mes_ano, tipo_ocorrencia) HAVING count(*) > 0
