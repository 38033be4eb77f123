-- uses: locate_two_layers, name_forms
SELECT bairro_objectid, regional_objectid, display AS region_on_record, nucleo_coordenada, count(*) AS addresses,
    count(*) / sum(count(*)) OVER (PARTITION BY bairro_objectid) AS share,
    (display = nucleo_coordenada) IS NOT TRUE AS conflict
FROM locate_two_layers
JOIN dim_geometria ON camada = 'bairros' AND objectid = bairro_objectid
LEFT JOIN name_forms ON text = nm_regiona
WHERE regional_objectid IS NOT NULL
GROUP BY bairro_objectid, regional_objectid, display, nucleo_coordenada
