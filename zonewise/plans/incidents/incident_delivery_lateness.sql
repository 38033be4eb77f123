WITH incidents AS (
    SELECT datacriacaoatendimento AS created,
        min(greatest(a.datacarga, l.datacarga)) AS complete, max(greatest(a.datacarga, l.datacarga)) AS last_change
    FROM atendimento a JOIN atendimentonatureza l ON atendimentoid = a.id JOIN natureza n ON n.id = naturezaid
    WHERE created IS NOT NULL GROUP BY a.id, created
)
SELECT date_trunc('month', created)::DATE AS mes_ano, count(*) AS incidents,
    count(*) FILTER (date_diff('month', created, complete) > 0) AS after_month_end,
    quantile_cont(complete::DATE - created::DATE, 0.99) AS p99_days,
    max(last_change) AS last_delivery
FROM incidents GROUP BY mes_ano
