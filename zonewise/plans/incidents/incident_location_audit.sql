-- uses: year_incidents, containing_features
SELECT atendimento_id, f.objectid, data_ocorrencia, bairro_original, nullif(name, '') AS bairro_coordenada,
    CASE
        WHEN lower(bairro_original) = lower(name) THEN 'OK'
        WHEN name <> '' THEN 'BAIRRO DIVERGENTE'
        WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 'FORA DE CURITIBA'
        ELSE 'SEM COORDENADA'
    END AS validacao_coordenada,
    coalesce(nullif(name, ''), bairro_original) AS bairro
FROM year_incidents LEFT JOIN containing_features f ON f.id = enderecoid AND f.neighbourhood
