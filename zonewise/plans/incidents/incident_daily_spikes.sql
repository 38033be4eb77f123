-- uses: year_incidents
WITH days AS (
    SELECT bairro, data_ocorrencia, count(*) AS incidents FROM year_incidents WHERE objectid IS NOT NULL GROUP BY ALL
)
SELECT d.*, coalesce(sum(earlier.incidents), 0) / 28 AS baseline
FROM days d LEFT JOIN days earlier ON earlier.bairro = d.bairro AND d.data_ocorrencia - earlier.data_ocorrencia BETWEEN 1 AND 28
WHERE d.data_ocorrencia >= DATE '2026-01-29' AND d.incidents >= 3
GROUP BY d.bairro, d.data_ocorrencia, d.incidents HAVING d.incidents > 2 * baseline
