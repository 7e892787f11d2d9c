WITH answers AS (
    UNPIVOT (
        SELECT co_municipio, m.co_uf, COLUMNS('^in_')
        FROM current_records JOIN municipalities m USING (co_municipio)
        WHERE nu_ano_censo = 2025 AND tp_situacao = 1
    ) ON COLUMNS('^in_') INTO NAME facility VALUE answer
), local AS (
    SELECT co_municipio, facility, co_uf, count(*) AS n_answers, sum(answer) AS n_yes
    FROM answers
    WHERE answer IN (0, 1)
    GROUP BY ALL
)
SELECT co_municipio, facility, co_uf, n_answers, n_yes / n_answers AS share,
       sum(n_yes) OVER state / sum(n_answers) OVER state AS state_share,
       sum(n_yes) OVER nation / sum(n_answers) OVER nation AS national_share,
       CAST(rank() OVER (state ORDER BY n_yes / n_answers DESC) AS INTEGER) AS state_rank
FROM local
WINDOW state AS (PARTITION BY facility, co_uf), nation AS (PARTITION BY facility)
