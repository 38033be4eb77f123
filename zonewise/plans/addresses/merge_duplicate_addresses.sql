-- uses: clean_addresses
SELECT id, min(id) OVER place AS master_id, count(*) OVER place AS group_size
FROM clean_addresses
WINDOW place AS (
    PARTITION BY cep, latitude, longitude,
    IF(cep IS NOT NULL AND isfinite(latitude) AND isfinite(longitude) AND latitude <> 0 AND longitude <> 0, NULL, id)
)
