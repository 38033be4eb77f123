-- uses: clean_addresses
SELECT child.id AS criancaid, a.cep, a.latitude, a.longitude, typed.bairro
FROM (SELECT DISTINCT id, enderecoid FROM crianca) child
JOIN clean_addresses a ON a.id = enderecoid
JOIN endereco typed ON typed.id = enderecoid
