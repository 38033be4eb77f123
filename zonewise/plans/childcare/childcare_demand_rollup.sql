-- uses: childcare_mart
SELECT (3 - bit_count(grouping(nucleo, bairro, turma)))::INTEGER AS depth, nucleo, bairro, turma,
    count(DISTINCT criancaid) FILTER (situacao = 'fila_ativa') AS queued,
    count(DISTINCT criancaid) FILTER (situacao = 'contemplado') AS awarded,
    count(DISTINCT criancaid) FILTER (situacao = 'deferido') AS approved
FROM childcare_mart GROUP BY ROLLUP (nucleo, bairro, turma)
