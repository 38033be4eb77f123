-- Every incident with a creation time once, with its graded address.
-- uses: graded_addresses
SELECT created, a.id AS enderecoid, bairro, bairro_coordenada, verdict
FROM (SELECT DISTINCT id, datacriacaoatendimento AS created, enderecoid FROM atendimento) i
LEFT JOIN graded_addresses a ON a.id = i.enderecoid
WHERE created IS NOT NULL
