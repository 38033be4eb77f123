-- uses: dated_cohorts, locate_two_layers, name_forms
WITH applications AS (
    SELECT DISTINCT ON (intencaovagaid) nucleo_coordenada AS home_region, display AS chosen_region
    FROM dated_cohorts JOIN locate_two_layers ON id = enderecoid LEFT JOIN name_forms ON text = nucleo
    WHERE run_date = DATE '2026-09-30' AND situacao = 'fila_ativa' ORDER BY intencaovagaid, regional_objectid
)
SELECT home_region, chosen_region, count(*) AS applications, count(*) / sum(count(*)) OVER (PARTITION BY home_region) AS share
FROM applications GROUP BY home_region, chosen_region
