-- uses: dated_cohorts, locate_two_layers, name_forms
SELECT c.* REPLACE (coalesce(bairro_coordenada, typed.display) AS bairro, coalesce(nucleo_coordenada, chosen.display) AS nucleo),
    typed.display AS bairro_original, bairro_coordenada, chosen.display AS nucleo_original, nucleo_coordenada
FROM dated_cohorts c
JOIN locate_two_layers ON id = enderecoid
LEFT JOIN name_forms typed ON typed.text = c.bairro
LEFT JOIN name_forms chosen ON chosen.text = c.nucleo
