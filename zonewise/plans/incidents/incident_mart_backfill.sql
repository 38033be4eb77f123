-- uses: delivered_types, canonical_neighbourhood_names, containing_features
SELECT date_trunc('month', data_ocorrencia)::DATE AS mes_ano, tipo_ocorrencia, count(*) AS row_count,
    count(DISTINCT atendimento_id) AS incidents, count(DISTINCT coalesce(nullif(name, ''), bairro_original)) AS neighbourhoods
FROM delivered_types
LEFT JOIN canonical_neighbourhood_names n ON n.id = enderecoid
LEFT JOIN containing_features f ON f.id = enderecoid AND f.neighbourhood
WHERE data_ocorrencia BETWEEN DATE '2025-01-01' AND DATE '2026-09-30'
    AND known_on = IF(data_ocorrencia >= DATE '2026-08-01', 'infinity', '2026-08-01')::TIMESTAMP
GROUP BY ALL
