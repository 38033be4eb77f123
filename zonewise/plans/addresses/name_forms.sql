-- The display form and the matching key of every place name that occurs in the addresses or boundaries.
WITH texts AS (
    SELECT bairro AS text FROM endereco
    UNION SELECT nome FROM dim_geometria
    UNION SELECT nm_regiona FROM dim_geometria
    UNION SELECT nucleo FROM vagaporunidade
), trimmed AS (
    SELECT text, trim(text, blanks) AS core, translate(core, blanks, repeat(' ', length(blanks))) AS spaced
    FROM texts, (
        -- Unicode white space, without the no-break spaces.
        SELECT string_agg(chr(code::INTEGER), '') AS blanks FROM range(12289) codes(code)
        WHERE regexp_matches(chr(code::INTEGER), '[\x09-\x0D\x1C-\x1F\x85\pZ]') AND code NOT IN (160, 8199, 8239)
    )
)
SELECT text,
    upper(core[1]) || lower(core[2:]) AS display,
    nullif(regexp_replace(strip_accents(upper(spaced)), ' +', ' ', 'g'), '') AS name_key
FROM trimmed
