-- uses: label_incidents, classify_incidents
SELECT DISTINCT id AS atendimento_id, CASE
    WHEN datacriacaoatendimento IS NULL THEN 'no_date'
    WHEN year(datacriacaoatendimento) <> 2026 THEN 'other_year'
    WHEN id NOT IN (SELECT atendimento_id FROM label_incidents) THEN 'after_run_date'
    WHEN id IN (SELECT atendimento_id FROM classify_incidents) THEN 'in_mart'
    WHEN id IN (SELECT atendimentoid FROM atendimentonatureza) THEN 'unknown_nature'
    ELSE 'no_nature' END AS outcome
FROM atendimento
