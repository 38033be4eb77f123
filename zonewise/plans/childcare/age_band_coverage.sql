-- uses: class_groups
SELECT turma, grupo_turma, datainicial::DATE AS first_day, datafinal::DATE AS last_day, count(DISTINCT id) AS children
FROM configuracaocorteetario
LEFT JOIN class_groups USING (turma)
LEFT JOIN crianca ON datanascimento::DATE BETWEEN datainicial::DATE AND datafinal::DATE
GROUP BY ALL
