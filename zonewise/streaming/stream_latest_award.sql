SELECT DISTINCT ON (criancaid) criancaid, intencaovagaid, data, situacao
FROM valecrechehistorico
WHERE criancaid IS NOT NULL AND data::DATE BETWEEN DATE '2026-01-01' AND DATE '2026-09-30'
    AND situacao IN ('Contemplado', 'ContemplacaoCanceladaViaAdm', 'ContemplacaoCanceladaViaPortal')
ORDER BY criancaid, data DESC, intencaovagaid DESC NULLS LAST, situacao DESC
