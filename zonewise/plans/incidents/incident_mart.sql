-- uses: year_incidents, incident_location_audit
SELECT atendimento_id, i.data_ocorrencia, mes_ano, tipo_ocorrencia, a.bairro, cep, latitude, longitude,
    status, origem_registro, dia_semana
FROM year_incidents i JOIN incident_location_audit a USING (atendimento_id)
