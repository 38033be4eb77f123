-- uses: first_choices
WITH awards AS (
    SELECT id, datacadastro, min(data) AS award
    FROM intencaovaga LEFT JOIN valecrechehistorico ON intencaovagaid = id AND situacao = 'Contemplado' AND data >= datacadastro
    WHERE datacadastro IS NOT NULL GROUP BY ALL
), outcomes AS (
    SELECT id AS intencaovagaid, award::DATE - datacadastro::DATE AS wait,
        EXISTS (SELECT 1 FROM valecrechehistorico h WHERE h.intencaovagaid = id AND situacao = 'Deferido' AND data >= award) AS approval
    FROM awards
)
SELECT nucleoid, count(*) AS applications, count(wait) AS awarded, count(*) FILTER (approval) AS approved,
    quantile_cont(wait, 0.5) AS median_days, quantile_cont(wait, 0.9) AS p90_days
FROM outcomes LEFT JOIN first_choices USING (intencaovagaid) GROUP BY nucleoid
