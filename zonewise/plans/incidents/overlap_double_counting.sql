-- uses: containing_features, year_incidents
WITH zones AS (
    SELECT id, list(objectid ORDER BY objectid) AS objectids FROM containing_features WHERE neighbourhood GROUP BY id
), pairs AS (
    SELECT id, objectids[1] AS first_objectid, unnest(objectids[2:]) AS other_objectid FROM zones
)
SELECT first_objectid, other_objectid, count(DISTINCT id) AS addresses, count(atendimento_id) AS extra_rows
FROM pairs LEFT JOIN year_incidents ON enderecoid = id GROUP BY first_objectid, other_objectid
