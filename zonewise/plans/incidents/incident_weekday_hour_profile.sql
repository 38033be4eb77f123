-- uses: year_incidents
WITH week AS (
    SELECT tipo_ocorrencia, total, unnest(range(168)) AS slot
    FROM (SELECT tipo_ocorrencia, count(*) AS total FROM year_incidents GROUP BY ALL)
), counts AS (
    SELECT tipo_ocorrencia, (isodow(created) - 1) * 24 + hour(created) AS slot, count(*) AS n FROM year_incidents GROUP BY ALL
)
SELECT tipo_ocorrencia, (slot // 24 + 1)::INTEGER AS ordem_dia_semana, (slot % 24)::INTEGER AS hour_of_day,
    coalesce(n, 0) AS incidents, incidents / total AS share
FROM week LEFT JOIN counts USING (tipo_ocorrencia, slot)
