-- Each queued child and class group whose home is located.
-- uses: dated_cohorts, graded_addresses
SELECT DISTINCT criancaid, grupo_turma, a.latitude, a.longitude, a.bairro
FROM dated_cohorts JOIN graded_addresses a ON id = enderecoid
WHERE run_date = DATE '2026-09-30' AND situacao = 'fila_ativa' AND objectid IS NOT NULL
