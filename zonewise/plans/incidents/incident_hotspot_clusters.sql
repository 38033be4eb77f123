-- uses: year_incidents
WITH RECURSIVE dense AS MATERIALIZED (
    SELECT [floor(longitude * 512), floor(latitude * 512)]::INTEGER[] AS cell, count(*) AS incidents
    FROM year_incidents WHERE objectid IS NOT NULL GROUP BY cell
    QUALIFY count(*) * count(*) OVER () >= 2 * sum(count(*)) OVER ()
), touching AS MATERIALIZED (
    SELECT * FROM (SELECT cell AS here, unnest([[cell[1] + n // 3 - 1, cell[2] + n % 3 - 1]::INTEGER[] FOR n IN range(9)]) AS there FROM dense)
    WHERE there IN (SELECT cell FROM dense)
), reached AS (
    SELECT cell, cell AS here FROM dense
    UNION
    SELECT cell, there FROM reached JOIN touching USING (here)
), labelled AS (
    SELECT cell, incidents, min(here) AS hotspot FROM reached JOIN dense USING (cell) GROUP BY ALL
)
SELECT cell[1] AS cell_x, cell[2] AS cell_y, incidents, hotspot[1] AS hotspot_x, hotspot[2] AS hotspot_y,
    count(*) OVER spot AS hotspot_cells, sum(incidents) OVER spot::BIGINT AS hotspot_incidents
FROM labelled WINDOW spot AS (PARTITION BY hotspot)
