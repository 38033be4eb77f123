-- uses: graded_addresses, postal_code_crosswalk
SELECT id, a.cep, coalesce(w.bairro_coordenada, bairro_original) AS bairro,
    CASE WHEN w.cep IS NOT NULL THEN 'postal_code' WHEN bairro_original IS NOT NULL THEN 'typed' ELSE 'none' END AS basis
FROM graded_addresses a LEFT JOIN postal_code_crosswalk w ON w.cep = a.cep AND is_main AND addresses >= 3 AND share >= 0.8
WHERE objectid IS NULL
