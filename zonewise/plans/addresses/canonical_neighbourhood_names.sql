-- uses: clean_addresses, official_names
SELECT id, bairro_chave,
    official_name IS NOT NULL AS mapped,
    coalesce(official_name, bairro_chave[1] || lower(bairro_chave[2:])) AS bairro_original
FROM clean_addresses LEFT JOIN official_names USING (bairro_chave)
