-- uses: class_groups
SELECT DISTINCT id AS criancaid, grupo_turma, group_name AS turma,
    datanascimento::DATE + INTERVAL 4 MONTHS <= DATE '2026-09-30' AS old_enough
FROM configuracaocorteetario
JOIN class_groups USING (turma)
JOIN crianca ON datanascimento::DATE BETWEEN datainicial::DATE AND datafinal::DATE
