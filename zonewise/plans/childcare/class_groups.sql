-- The classes that each class group unites.
SELECT 7 AS grupo_turma, 'Berçário' AS group_name, unnest([1, 2, 7]) AS turma
UNION ALL
SELECT 8, 'Maternal', unnest([3, 4, 8])
