-- uses: graded_addresses
SELECT id, cep, latitude, longitude, verdict, bairro, verdict <> 'OK' AS needs_review FROM graded_addresses
