-- Each incident's type as known on some dates, from what had been delivered before.
WITH links AS (
    SELECT atendimentoid, datacarga, list_position([
        flagrante AND id <> 12, nomenatureza ILIKE '%maria da penha%', id = 1,
        regexp_matches(lower(nomenatureza), 'tr[aâ]nsito'), id = 12, true
    ], true) AS priority
    FROM atendimentonatureza JOIN natureza ON id = naturezaid
), dates AS (
    SELECT unnest(['2026-02-01', '2026-04-01', '2026-07-01', '2026-08-01', '2026-10-01', 'infinity']::TIMESTAMP[])
        AS known_on
)
SELECT id AS atendimento_id, known_on, enderecoid, datacriacaoatendimento::DATE AS data_ocorrencia,
    ['Crime', 'Maria da Penha', 'Defesa Civil', 'Trânsito', 'Drogas', 'Outros'][min(priority)] AS tipo_ocorrencia
FROM atendimento a JOIN links l ON atendimentoid = id JOIN dates ON greatest(a.datacarga, l.datacarga) < known_on
GROUP BY ALL
