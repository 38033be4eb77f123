WITH natures AS (
    SELECT atendimentoid AS atendimento_id, list(n.id) AS ids,
        coalesce(list(n.id) FILTER (flagrante), []) AS caught_in_the_act,
        coalesce(string_agg(lower(nomenatureza), '|'), '') AS names
    FROM atendimentonatureza JOIN natureza n ON n.id = naturezaid
    WHERE atendimentoid IN (SELECT id FROM atendimento) GROUP BY atendimentoid
), flagged AS (
    SELECT atendimento_id, [
        len([id FOR id IN caught_in_the_act IF id <> 12]) > 0,
        contains(names, 'maria da penha'),
        list_contains(ids, 1),
        regexp_matches(names, 'tr[aâ]nsito'),
        list_contains(ids, 12),
        true
    ]::INTEGER[] AS flags
    FROM natures
)
SELECT atendimento_id, flags[1] AS flg_crime, flags[2] AS flg_maria_penha, flags[3] AS flg_defesa_civil,
    flags[4] AS flg_transito, flags[5] AS flg_drogas,
    ['Crime', 'Maria da Penha', 'Defesa Civil', 'Trânsito', 'Drogas', 'Outros'][list_position(flags, 1)] AS tipo_ocorrencia
FROM flagged
