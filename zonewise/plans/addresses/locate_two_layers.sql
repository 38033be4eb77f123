-- uses: locate_addresses, containing_features
SELECT a.id, a.objectid AS bairro_objectid, r.objectid AS regional_objectid, bairro_coordenada, name AS nucleo_coordenada
FROM locate_addresses a LEFT JOIN containing_features r ON r.id = a.id AND camada = 'regionais'
