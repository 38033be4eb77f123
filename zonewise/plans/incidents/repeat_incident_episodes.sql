-- uses: dated_incidents
WITH gaps AS (
    SELECT *, created > lag(created) OVER (PARTITION BY enderecoid ORDER BY created) + INTERVAL 48 HOURS AS opens
    FROM dated_incidents WHERE enderecoid IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY enderecoid ORDER BY created) AS episode FROM gaps
)
SELECT enderecoid, min(created) AS started, max(created) AS ended, count(*) AS incidents, bairro
FROM numbered GROUP BY enderecoid, bairro, episode HAVING incidents >= 2
