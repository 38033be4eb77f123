-- uses: placed_cohorts
SELECT * EXCLUDE (run_date, enderecoid, bairro_original, bairro_coordenada, nucleo_original, nucleo_coordenada)
FROM placed_cohorts WHERE run_date = DATE '2026-09-30'
