-- uses: incident_mart
SELECT * FROM incident_mart
