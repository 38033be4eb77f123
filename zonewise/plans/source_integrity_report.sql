SELECT 'atendimento.enderecoid' AS reference, count(*) AS row_count, count(*) - count(DISTINCT t) AS repeated_rows,
    count(*) - count(enderecoid) AS null_keys,
    count(enderecoid) FILTER (enderecoid NOT IN (SELECT id FROM endereco)) AS orphans
FROM atendimento t
UNION ALL
SELECT 'crianca.enderecoid', count(*), count(*) - count(DISTINCT t),
    count(*) - count(enderecoid),
    count(enderecoid) FILTER (enderecoid NOT IN (SELECT id FROM endereco))
FROM crianca t
UNION ALL
SELECT 'atendimentonatureza.atendimentoid', count(*), count(*) - count(DISTINCT t),
    count(*) - count(atendimentoid),
    count(atendimentoid) FILTER (atendimentoid NOT IN (SELECT id FROM atendimento))
FROM atendimentonatureza t
UNION ALL
SELECT 'atendimentonatureza.naturezaid', count(*), count(*) - count(DISTINCT t),
    count(*) - count(naturezaid),
    count(naturezaid) FILTER (naturezaid NOT IN (SELECT id FROM natureza))
FROM atendimentonatureza t
UNION ALL
SELECT 'intencaovaga.criancaid', count(*), count(*) - count(DISTINCT t),
    count(*) - count(criancaid),
    count(criancaid) FILTER (criancaid NOT IN (SELECT id FROM crianca))
FROM intencaovaga t
UNION ALL
SELECT 'valecrechehistorico.criancaid', count(*), count(*) - count(DISTINCT t),
    count(*) - count(criancaid),
    count(criancaid) FILTER (criancaid NOT IN (SELECT id FROM crianca))
FROM valecrechehistorico t
UNION ALL
SELECT 'intencaovagaunidade.intencaovagaid', count(*), count(*) - count(DISTINCT t),
    count(*) - count(intencaovagaid),
    count(intencaovagaid) FILTER (intencaovagaid NOT IN (SELECT id FROM intencaovaga))
FROM intencaovagaunidade t
UNION ALL
SELECT 'valecrechehistorico.intencaovagaid', count(*), count(*) - count(DISTINCT t),
    count(*) - count(intencaovagaid),
    count(intencaovagaid) FILTER (intencaovagaid NOT IN (SELECT id FROM intencaovaga))
FROM valecrechehistorico t
