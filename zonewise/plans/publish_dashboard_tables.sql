-- Every table is turned into one row per value, as text. Adding zero makes minus zero plain zero.
-- uses: incident_mart, childcare_mart
WITH features AS (
    SELECT * REPLACE (
        TRY_CAST(objectid AS INTEGER) AS objectid, IF(isnan(codigo), NULL, codigo + 0) AS codigo,
        IF(isnan(shape_area), NULL, shape_area + 0) AS shape_area,
        IF(isnan(shape_len), NULL, shape_len + 0) AS shape_len
    ) FROM dim_geometria
), published AS (
    SELECT 'dim_bairros_geometria' AS table_name, [
        objectid::TEXT, IF(codigo = trunc(codigo), TRY_CAST(codigo AS INTEGER), NULL)::TEXT, tipo, nome, fonte,
        cd_regiona::TEXT, nm_regiona, shape_area::TEXT, shape_len::TEXT, geometry_wkt
    ] AS texts FROM features WHERE camada = 'bairros'
    UNION ALL
    SELECT 'dim_regionais_geometria', [
        objectid::TEXT, codigo::TEXT, tipo, nome, nome_leg, cod_leg, fonte, shape_area::TEXT, shape_len::TEXT, geometry_wkt
    ] FROM features WHERE camada = 'regionais'
    UNION ALL
    SELECT 'incident_mart', [
        atendimento_id::TEXT, data_ocorrencia::TEXT, mes_ano::TEXT, tipo_ocorrencia, bairro, cep,
        (latitude + 0)::TEXT, (longitude + 0)::TEXT, status, origem_registro, dia_semana
    ] FROM incident_mart
    UNION ALL
    SELECT 'childcare_mart', [
        intencaovagaid::TEXT, criancaid::TEXT, data_referencia::TEXT, cep, (latitude + 0)::TEXT, (longitude + 0)::TEXT,
        bairro, nucleoid::TEXT, nucleo, grupo_turma::TEXT, turma, situacao
    ] FROM childcare_mart
), schemas(table_name, listed) AS (VALUES
    ('dim_bairros_geometria', 'objectid:int codigo:int tipo nome fonte cd_regiona:int nm_regiona shape_area:double
        shape_len:double geometry_wkt'),
    ('dim_regionais_geometria', 'objectid:int codigo:double tipo nome nome_leg cod_leg fonte shape_area:double
        shape_len:double geometry_wkt'),
    ('incident_mart', 'atendimento_id:bigint data_ocorrencia:date mes_ano:date tipo_ocorrencia bairro cep latitude:double
        longitude:double status origem_registro dia_semana'),
    ('childcare_mart', 'intencaovagaid:bigint criancaid:bigint data_referencia:date cep latitude:double longitude:double
        bairro nucleoid:bigint nucleo grupo_turma:int turma situacao')
), declared AS (
    SELECT table_name, split(unnest(entries), ':') AS entry, generate_subscripts(entries, 1)::INTEGER AS position
    FROM (SELECT table_name, regexp_split_to_array(listed, '\s+') AS entries FROM schemas)
)
SELECT table_name, entry[1] AS column_name, position, coalesce(entry[2], 'string') AS data_type,
    count(texts) AS row_count, count(texts) - count(texts[position]) AS null_count,
    count(DISTINCT texts[position]) AS distinct_count
FROM declared LEFT JOIN published USING (table_name) GROUP BY ALL
