WITH changes AS (
    SELECT intencaovagaid, data, max(situacao) AS state FROM valecrechehistorico
    WHERE intencaovagaid IS NOT NULL AND data IS NOT NULL AND situacao IS NOT NULL GROUP BY intencaovagaid, data
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY intencaovagaid ORDER BY data)
)
SELECT intencaovagaid, row_number() OVER history::INTEGER AS version, state AS situacao, data AS valid_from,
    lead(data) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW history AS (PARTITION BY intencaovagaid ORDER BY data)
