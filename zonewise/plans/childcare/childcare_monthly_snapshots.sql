-- uses: placed_cohorts
SELECT run_date, situacao, nucleo, count(*) AS row_count, count(DISTINCT criancaid) AS children FROM placed_cohorts GROUP BY ALL
