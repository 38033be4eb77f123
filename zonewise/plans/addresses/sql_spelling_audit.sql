-- uses: clean_addresses, graded_addresses
SELECT e.bairro AS spelling, bairro_typed, g.bairro_chave, mapped, bairro_original, count(*) AS addresses,
    count(DISTINCT g.cep) AS postal_codes, count(objectid) AS located,
    count(*) FILTER (verdict = 'BAIRRO DIVERGENTE') AS divergent
FROM endereco e JOIN clean_addresses USING (id) JOIN graded_addresses g USING (id) GROUP BY ALL
