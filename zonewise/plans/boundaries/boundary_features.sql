-- uses: name_forms
SELECT dim_geometria.*, display AS name, name_key,
    coalesce(camada = 'bairros' AND tipo = 'DIVISA DE BAIRROS', false) AS neighbourhood,
    coalesce(neighbourhood AND display <> '', false) AS official
FROM dim_geometria LEFT JOIN name_forms ON text = nome
