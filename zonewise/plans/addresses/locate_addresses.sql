-- uses: containing_features
SELECT e.id, objectid, name AS bairro_coordenada
FROM endereco e LEFT JOIN containing_features f ON f.id = e.id AND camada = 'bairros'
