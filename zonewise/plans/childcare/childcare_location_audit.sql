-- uses: placed_cohorts
WITH graded AS (
    SELECT *, IF(latitude IS NULL OR longitude IS NULL, 'SEM COORDENADA', 'FORA DE CURITIBA') AS unlocated,
        lower(concat(bairro_original)) = lower(bairro_coordenada) AS same_bairro,
        lower(concat(nucleo_original)) = lower(nucleo_coordenada) AS same_nucleo
    FROM placed_cohorts WHERE run_date = DATE '2026-09-30'
)
SELECT situacao, intencaovagaid, criancaid, data_referencia, grupo_turma, bairro_original, bairro_coordenada,
    CASE same_bairro WHEN true THEN 'OK' WHEN false THEN 'BAIRRO DIVERGENTE' ELSE unlocated END AS validacao_bairro,
    nucleo_original, nucleo_coordenada,
    CASE same_nucleo WHEN true THEN 'OK' WHEN false THEN 'NÚCLEO DIVERGENTE' ELSE unlocated END AS validacao_nucleo
FROM graded
