-- uses: name_forms
WITH texts AS (
    SELECT id, bairro,
        regexp_replace(cep, '\D', '', 'g') AS digits,
        [
            TRY_CAST(regexp_extract(
                replace(text, ',', '.'), '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity)\s*$', 1
            ) AS DOUBLE)
            FOR text IN [latitude, longitude]
        ] AS point
    FROM endereco
)
SELECT id,
    IF(regexp_full_match(digits, '0*8[0-3]\d{6}'), digits[:8], NULL) AS cep,
    point[1] AS latitude,
    point[2] AS longitude,
    display AS bairro_typed,
    name_key AS bairro_chave
FROM texts LEFT JOIN name_forms ON text = bairro
