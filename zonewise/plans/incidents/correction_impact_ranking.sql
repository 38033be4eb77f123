-- uses: year_incidents, boundary_features
WITH counts AS (
    SELECT name,
        count(*) FILTER (bairro_original = name) AS typed_incidents,
        count(*) FILTER (bairro = name) AS corrected_incidents,
        count(*) FILTER (bairro = name AND bairro_original IS DISTINCT FROM name) AS gained,
        count(*) FILTER (bairro_original = name AND bairro IS DISTINCT FROM name) AS lost
    FROM (SELECT DISTINCT name FROM boundary_features WHERE official)
    LEFT JOIN year_incidents ON name IN (bairro_original, bairro)
    GROUP BY name
)
SELECT name AS bairro, * EXCLUDE (name),
    rank() OVER (ORDER BY typed_incidents DESC)::INTEGER AS typed_rank,
    rank() OVER (ORDER BY corrected_incidents DESC)::INTEGER AS corrected_rank
FROM counts
