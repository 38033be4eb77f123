-- uses: incident_mart, delivered_types
WITH batches AS (
    SELECT atendimento_id,
        list_position(['2026-04-01', '2026-07-01', '2026-10-01', 'infinity']::TIMESTAMP[], known_on) AS batch,
        tipo_ocorrencia <> lag(tipo_ocorrencia) OVER (PARTITION BY atendimento_id ORDER BY known_on) AS retyped
    FROM delivered_types WHERE batch IS NOT NULL
), history AS (
    SELECT atendimento_id, min(batch) AS inserted_in, max(batch) FILTER (retyped) AS updated_in FROM batches GROUP BY ALL
)
SELECT * FROM incident_mart JOIN history USING (atendimento_id)
