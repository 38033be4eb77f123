-- DuckDB counts edits in bytes, so characters beyond ASCII stand in as one byte each.
-- uses: canonical_neighbourhood_names, official_names
WITH unmapped AS (
    SELECT bairro_chave, count(*) AS addresses FROM canonical_neighbourhood_names
    WHERE NOT mapped AND bairro_chave IS NOT NULL GROUP BY ALL
), closest AS (
    SELECT DISTINCT ON (u.bairro_chave) u.bairro_chave, official_name AS suggested_name,
        levenshtein(
            regexp_replace(u.bairro_chave, '[^\x00-\x7F]', chr(1), 'g'), regexp_replace(o.bairro_chave, '[^\x00-\x7F]', chr(1), 'g')
        )::INTEGER AS edits
    FROM unmapped u JOIN official_names o ON length(u.bairro_chave) BETWEEN length(o.bairro_chave) - 2 AND length(o.bairro_chave) + 2
    WHERE edits <= 2 ORDER BY u.bairro_chave, edits, o.bairro_chave
)
SELECT * FROM unmapped LEFT JOIN closest USING (bairro_chave)
