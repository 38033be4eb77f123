-- Each incident of the mart once, with its graded address.
-- uses: label_incidents, classify_incidents, graded_addresses
SELECT l.*, tipo_ocorrencia, created, enderecoid, a.* EXCLUDE (id)
FROM label_incidents l
JOIN classify_incidents USING (atendimento_id)
JOIN (SELECT DISTINCT id AS atendimento_id, datacriacaoatendimento AS created, enderecoid FROM atendimento) USING (atendimento_id)
LEFT JOIN graded_addresses a ON a.id = enderecoid
