-- uses: queue_cohort, offered_places, region_names
WITH sides AS (
    SELECT nucleoid, grupo_turma, criancaid, 0 AS places FROM queue_cohort
    UNION ALL SELECT nucleoid, grupo_turma, NULL, places FROM offered_places
), totals AS (
    SELECT nucleoid, grupo_turma, nucleo, count(DISTINCT criancaid) AS children, sum(places)::BIGINT AS places
    FROM sides LEFT JOIN region_names USING (nucleoid) WHERE nucleoid IS NOT NULL GROUP BY ALL
)
SELECT *, greatest(children - places, 0) AS shortfall, places / nullif(children, 0) AS coverage FROM totals
