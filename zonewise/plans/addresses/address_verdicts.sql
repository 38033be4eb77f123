-- uses: graded_addresses
SELECT id, objectid, bairro_original, bairro_coordenada, verdict, bairro FROM graded_addresses
