WITH numbered AS (
    SELECT *, nu_ano_censo - row_number() OVER (
               PARTITION BY co_entidade, no_entidade, co_municipio, tp_dependencia, tp_localizacao
               ORDER BY nu_ano_censo) AS run
    FROM current_records
), runs AS (
    SELECT co_entidade, no_entidade, co_municipio, tp_dependencia, tp_localizacao, run,
           min(nu_ano_censo) AS from_year, max(nu_ano_censo) AS to_year
    FROM numbered
    GROUP BY ALL
)
SELECT co_entidade,
       CAST(row_number() OVER (PARTITION BY co_entidade ORDER BY from_year) AS INTEGER) AS version,
       from_year, to_year, no_entidade, co_municipio, tp_dependencia, tp_localizacao,
       to_year = (SELECT max(nu_ano_censo) FROM schools) AS is_latest
FROM runs
