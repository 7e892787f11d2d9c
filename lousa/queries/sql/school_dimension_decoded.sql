WITH newest AS (
    SELECT *, min(nu_ano_censo) OVER (PARTITION BY co_entidade) AS first_year
    FROM current_records
    QUALIFY nu_ano_censo = max(nu_ano_censo) OVER (PARTITION BY co_entidade)
), entries AS (
    SELECT column_name, unnest(codes, recursive := true), generate_subscripts(codes, 1) AS place
    FROM data_dictionary
), meanings AS (
    SELECT * FROM entries QUALIFY place = min(place) OVER (PARTITION BY column_name, code)
)
SELECT co_entidade, first_year, nu_ano_censo AS last_year, no_entidade, co_municipio,
       no_municipio, no_uf, no_regiao, n.label AS network, l.label AS location, s.label AS situation
FROM newest
LEFT JOIN municipalities USING (co_municipio)
LEFT JOIN meanings n ON n.column_name = 'TP_DEPENDENCIA' AND n.code = tp_dependencia
LEFT JOIN meanings l ON l.column_name = 'TP_LOCALIZACAO' AND l.code = tp_localizacao
LEFT JOIN meanings s ON s.column_name = 'TP_SITUACAO' AND s.code = tp_situacao
