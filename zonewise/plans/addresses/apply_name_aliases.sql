-- uses: graded_addresses, mine_name_aliases, fuzzy_match_typed_names, official_names, name_forms
WITH offered AS (
    SELECT bairro_chave, bairro AS target FROM mine_name_aliases
    UNION SELECT bairro_chave, suggested_name FROM fuzzy_match_typed_names
), accepted AS (
    SELECT offered.bairro_chave, any_value(official_name) AS meant
    FROM offered JOIN name_forms ON display = target JOIN official_names o ON o.bairro_chave = name_key
    GROUP BY ALL HAVING count(DISTINCT name_key) = 1
)
SELECT id, CASE WHEN mapped THEN 'official' WHEN meant IS NOT NULL THEN 'alias' ELSE 'unmapped' END AS name_source,
    coalesce(meant, a.bairro_original) AS bairro_original, a.verdict AS verdict_before,
    CASE WHEN meant IS NULL OR objectid IS NULL THEN a.verdict
        WHEN lower(meant) = lower(bairro_coordenada) THEN 'OK' ELSE 'BAIRRO DIVERGENTE' END AS verdict,
    coalesce(bairro_coordenada, meant, a.bairro_original) AS bairro
FROM graded_addresses a LEFT JOIN accepted USING (bairro_chave)
