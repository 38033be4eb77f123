-- Both marts are built afresh for every run. Each row counts for its own run and against the next.
-- uses: delivered_types, canonical_neighbourhood_names, containing_features
-- uses: child_addresses, child_class_groups, locate_two_layers, name_forms
WITH runs AS (
    SELECT run_date, lead(run_date) OVER (ORDER BY run_date) AS next_run,
        IF(next_run IS NULL, 'infinity', '2026-02-01')::TIMESTAMP AS known_on
    FROM (SELECT unnest(['2025-12-30', '2025-12-31', '2026-01-31', '2026-09-30']::DATE[]) AS run_date)
), events AS (
    SELECT id AS intencaovagaid, criancaid, datacadastro AS data, 'fila_ativa' AS situacao,
        TIMESTAMP '-infinity' AS datacarga
    FROM intencaovaga WHERE status = 1 AND NOT valecrechedeferido
    UNION ALL
    SELECT intencaovagaid, criancaid, data, 'contemplado', datacarga FROM valecrechehistorico
    WHERE situacao IN ('Contemplado', 'ContemplacaoCanceladaViaAdm', 'ContemplacaoCanceladaViaPortal')
    UNION ALL
    SELECT intencaovagaid, criancaid, data, 'deferido', datacarga FROM valecrechehistorico
    WHERE situacao IN ('Deferido', 'DeferimentoCanceladoViaAdm', 'DeferimentoCanceladoViaPortal')
), entries AS (
    SELECT DISTINCT run_date, situacao, intencaovagaid, criancaid, data::DATE AS day, enderecoid
    FROM events
    JOIN runs ON year(data) = year(run_date) AND data::DATE <= run_date AND datacarga < known_on
    JOIN crianca ON id = criancaid
    QUALIFY CASE situacao
        WHEN 'fila_ativa' THEN datanascimento::DATE + INTERVAL 4 MONTHS <= run_date
        WHEN 'contemplado' THEN row_number() OVER (
            PARTITION BY run_date, situacao, criancaid ORDER BY data DESC, intencaovagaid DESC NULLS LAST) = 1
        ELSE true END
), stored AS (
    SELECT run_date, 'incidents' AS target, atendimento_id AS record_id, data_ocorrencia AS record_day,
        tipo_ocorrencia AS category, coalesce(nullif(name, ''), bairro_original) AS bairro
    FROM delivered_types JOIN runs USING (known_on)
    LEFT JOIN canonical_neighbourhood_names n ON n.id = enderecoid
    LEFT JOIN containing_features f ON f.id = enderecoid AND f.neighbourhood
    WHERE year(data_ocorrencia) = year(run_date) AND data_ocorrencia <= run_date
    UNION ALL
    SELECT run_date, situacao, criancaid, day, turma, coalesce(bairro_coordenada, display)
    FROM entries JOIN child_addresses USING (criancaid) JOIN child_class_groups USING (criancaid)
    JOIN locate_two_layers ON id = enderecoid
    LEFT JOIN name_forms ON text = bairro
), counted AS (
    SELECT *, 1 AS delta FROM stored
    UNION ALL
    SELECT next_run, target, record_id, record_day, category, bairro, -1 FROM stored JOIN runs USING (run_date)
    WHERE next_run IS NOT NULL
)
SELECT run_date, target, record_id, record_day, category, bairro, sum(delta)::BIGINT AS delta
FROM counted GROUP BY ALL HAVING sum(delta) <> 0
