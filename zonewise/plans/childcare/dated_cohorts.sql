-- The three cohorts as of each of the twelve month ends up to the run date.
-- uses: child_addresses, child_class_groups, first_choices
WITH events AS (
    SELECT id AS intencaovagaid, criancaid, datacadastro AS data, 'fila_ativa' AS situacao
    FROM intencaovaga WHERE status = 1 AND NOT valecrechedeferido
    UNION ALL
    SELECT intencaovagaid, criancaid, data, 'contemplado' FROM valecrechehistorico
    WHERE situacao IN ('Contemplado', 'ContemplacaoCanceladaViaAdm', 'ContemplacaoCanceladaViaPortal')
    UNION ALL
    SELECT intencaovagaid, criancaid, data, 'deferido' FROM valecrechehistorico
    WHERE situacao IN ('Deferido', 'DeferimentoCanceladoViaAdm', 'DeferimentoCanceladoViaPortal')
), run_dates AS (
    SELECT last_day(DATE '2025-10-01' + to_months(n::INTEGER)) AS run_date FROM range(12) months(n)
), entries AS (
    SELECT DISTINCT run_date, situacao, intencaovagaid, criancaid, data::DATE AS data_referencia, enderecoid
    FROM events
    JOIN run_dates ON year(data) = year(run_date) AND data::DATE <= run_date
    JOIN crianca ON id = criancaid
    QUALIFY CASE situacao
        WHEN 'fila_ativa' THEN datanascimento::DATE + INTERVAL 4 MONTHS <= run_date
        WHEN 'contemplado' THEN row_number() OVER (
            PARTITION BY run_date, situacao, criancaid ORDER BY data DESC, intencaovagaid DESC NULLS LAST) = 1
        ELSE true END
)
SELECT intencaovagaid, criancaid, data_referencia, cep, latitude, longitude, bairro, nucleoid, nucleo, grupo_turma, turma,
    situacao, run_date, enderecoid
FROM entries JOIN child_addresses USING (criancaid) JOIN child_class_groups USING (criancaid)
LEFT JOIN first_choices USING (intencaovagaid)
