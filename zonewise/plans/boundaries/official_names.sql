-- uses: boundary_features
SELECT name_key AS bairro_chave, max(name) AS official_name FROM boundary_features WHERE official GROUP BY name_key
