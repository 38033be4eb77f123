-- uses: queued_homes
WITH RECURSIVE cells AS (
    SELECT 10 AS level, floor(longitude * 1024)::INTEGER AS cell_x, floor(latitude * 1024)::INTEGER AS cell_y,
        count(DISTINCT criancaid) AS children
    FROM queued_homes GROUP BY 2, 3
    UNION ALL
    SELECT level - 1, floor(cell_x / 2)::INTEGER, floor(cell_y / 2)::INTEGER, sum(children)::BIGINT
    FROM cells WHERE children < 10 AND level > 4 GROUP BY 1, 2, 3
)
SELECT * FROM cells WHERE children >= 10
UNION ALL
SELECT NULL, NULL, NULL, coalesce(sum(children), 0)::BIGINT FROM cells WHERE children < 10 AND level = 4
