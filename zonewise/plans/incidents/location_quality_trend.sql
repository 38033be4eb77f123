-- uses: year_incidents
WITH months AS (
    SELECT mes_ano, origem_registro, count(*) AS incidents, count(*) FILTER (verdict = 'OK') AS ok,
        count(*) FILTER (verdict = 'BAIRRO DIVERGENTE') AS divergent, ok / incidents AS ok_share
    FROM year_incidents GROUP BY mes_ano, origem_registro
)
SELECT m.*, previous.ok_share AS previous_ok_share, sum(m.ok) OVER so_far / sum(m.incidents) OVER so_far AS year_to_date_ok_share
FROM months m
LEFT JOIN months previous ON previous.origem_registro = m.origem_registro AND previous.mes_ano = m.mes_ano - INTERVAL 1 MONTH
WINDOW so_far AS (PARTITION BY m.origem_registro ORDER BY m.mes_ano)
