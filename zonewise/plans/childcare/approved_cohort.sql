-- uses: dated_cohorts
SELECT * EXCLUDE (run_date, enderecoid) FROM dated_cohorts WHERE run_date = DATE '2026-09-30' AND situacao = 'deferido'
