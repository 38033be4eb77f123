SELECT DISTINCT id AS atendimento_id,
    datacriacaoatendimento::DATE AS data_ocorrencia,
    date_trunc('month', data_ocorrencia)::DATE AS mes_ano,
    isodow(data_ocorrencia)::INTEGER AS ordem_dia_semana,
    ['Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado', 'Domingo'][ordem_dia_semana] AS dia_semana,
    MAP {1: 'Aberto', 2: 'Em Atendimento', 3: 'Encerrado', 4: 'Atendido'}[statusatendimento] AS status,
    IF(origem = '156', 'Central 156', IF(regexp_matches(origem, '\S'), 'Sigesguarda', 'Sem Nº Ocorrência')) AS origem_registro
FROM atendimento
WHERE datacriacaoatendimento::DATE BETWEEN DATE '2026-01-01' AND DATE '2026-09-30'
