-- uses: clean_addresses
WITH centred AS (
    SELECT *, median(latitude) OVER code AS centre_latitude, median(longitude) OVER code AS centre_longitude
    FROM clean_addresses WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND cep <> '80000000'
    WINDOW code AS (PARTITION BY cep) QUALIFY count(*) OVER code >= 5
)
SELECT id, cep, centre_latitude, centre_longitude,
    sqrt(((longitude - centre_longitude) * 100500) ** 2 + ((latitude - centre_latitude) * 110800) ** 2) AS distance_m
FROM centred WHERE distance_m > 2000
