-- uses: clean_addresses, canonical_neighbourhood_names, containing_features
WITH zone AS (
    SELECT id, min(objectid) AS objectid, arg_min(name, objectid) AS bairro_coordenada
    FROM containing_features WHERE official GROUP BY id
)
SELECT id, e.sistema, c.cep, c.latitude, c.longitude, c.bairro_chave, mapped, objectid, bairro_original, bairro_coordenada,
    CASE
        WHEN lower(bairro_original) = lower(bairro_coordenada) THEN 'OK'
        WHEN objectid IS NOT NULL THEN 'BAIRRO DIVERGENTE'
        WHEN c.latitude IS NOT NULL AND c.longitude IS NOT NULL THEN 'FORA DE CURITIBA'
        ELSE 'SEM COORDENADA'
    END AS verdict,
    coalesce(bairro_coordenada, bairro_original) AS bairro
FROM endereco e JOIN clean_addresses c USING (id) JOIN canonical_neighbourhood_names USING (id) LEFT JOIN zone USING (id)
