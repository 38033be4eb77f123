-- uses: classify_incidents, graded_addresses, containing_features, placed_cohorts
WITH stored AS (
    SELECT run_date, 'incidents' AS target, coalesce(nullif(name, ''), bairro_original) AS bairro, day
    FROM (SELECT DISTINCT id AS atendimento_id, datacriacaoatendimento::DATE AS day, enderecoid FROM atendimento)
    JOIN classify_incidents USING (atendimento_id)
    JOIN (VALUES (DATE '2025-12-31'), (DATE '2026-09-30')) runs(run_date) ON year(day) = year(run_date) AND day <= run_date
    LEFT JOIN graded_addresses a ON a.id = enderecoid AND sistema = 'guarda'
    LEFT JOIN containing_features f ON f.id = a.id AND f.neighbourhood
    UNION ALL
    SELECT run_date, situacao, c.bairro, data_referencia FROM placed_cohorts c JOIN endereco ON id = enderecoid
    WHERE sistema = 'educacao' AND run_date IN (DATE '2025-12-31', DATE '2026-09-30')
)
SELECT run_date, target, bairro, count(*) AS row_count, min(day) AS first_day, max(day) AS last_day FROM stored GROUP BY ALL
