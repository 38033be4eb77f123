-- uses: graded_addresses
WITH counts AS (
    SELECT bairro_chave, bairro, count(*) AS support, sum(count(*)) OVER (PARTITION BY bairro_chave)::BIGINT AS addresses
    FROM graded_addresses WHERE objectid IS NOT NULL AND bairro_chave IS NOT NULL AND NOT mapped GROUP BY bairro_chave, bairro
)
SELECT *, support / addresses AS share FROM counts WHERE support >= 2 AND 5 * support >= 3 * addresses
