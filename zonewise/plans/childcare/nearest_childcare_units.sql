-- uses: queued_homes, offered_places, graded_addresses
WITH units AS (
    SELECT DISTINCT unidadeid, grupo_turma, latitude, longitude
    FROM offered_places
    JOIN (SELECT unidadeid, min(enderecoid) AS id FROM vagaporunidade GROUP BY unidadeid) USING (unidadeid)
    JOIN graded_addresses USING (id)
    WHERE places > 0 AND objectid IS NOT NULL
), distances AS (
    SELECT criancaid, grupo_turma, unidadeid,
        sqrt(((h.longitude - u.longitude) * 100500) ** 2 + ((h.latitude - u.latitude) * 110800) ** 2) AS distance_m
    FROM queued_homes h JOIN units u USING (grupo_turma)
)
SELECT criancaid, grupo_turma,
    row_number() OVER (PARTITION BY criancaid, grupo_turma ORDER BY distance_m, unidadeid)::INTEGER AS position, unidadeid, distance_m
FROM distances QUALIFY position <= 3
