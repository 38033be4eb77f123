-- uses: graded_addresses
WITH pairs AS (
    SELECT bairro_coordenada, bairro_original, count(*) AS addresses
    FROM graded_addresses WHERE mapped AND verdict = 'BAIRRO DIVERGENTE' GROUP BY ALL
), totals AS (
    SELECT bairro_coordenada, count(*) AS total FROM graded_addresses GROUP BY ALL
)
SELECT pairs.*, addresses / total AS share,
    row_number() OVER (PARTITION BY bairro_coordenada ORDER BY addresses DESC, bairro_original)::INTEGER AS position
FROM pairs JOIN totals USING (bairro_coordenada)
