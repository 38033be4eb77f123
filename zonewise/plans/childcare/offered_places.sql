-- uses: class_groups
SELECT unidadeid, nucleoid, grupo_turma, IF(vagas > 0, vagas, 0) AS places
FROM (SELECT DISTINCT * FROM vagaporunidade) JOIN class_groups USING (turma)
