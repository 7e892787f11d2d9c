WITH totals AS (
    SELECT co_municipio, nu_ano_censo, stage, CAST(coalesce(sum(pupils), 0) AS BIGINT) AS n_enrolled
    FROM (
        SELECT co_municipio, nu_ano_censo,
               unnest(['infantil', 'fundamental', 'medio', 'adultos']) AS stage,
               unnest([qt_mat_infantil, qt_mat_fundamental, qt_mat_medio, qt_mat_adultos]) AS pupils
        FROM current_records
        WHERE co_municipio IS NOT NULL
    )
    GROUP BY ALL
), compared AS (
    SELECT co_municipio, t.nu_ano_censo, stage, t.n_enrolled,
           max(e.n_enrolled) FILTER (e.nu_ano_censo = t.nu_ano_censo - 1) AS n_previous,
           avg(e.n_enrolled) AS mean_3_years
    FROM totals t JOIN totals e USING (co_municipio, stage)
    WHERE t.nu_ano_censo - e.nu_ano_censo BETWEEN 0 AND 2
    GROUP BY ALL
)
SELECT co_municipio, nu_ano_censo, stage, n_enrolled, n_previous,
       (n_enrolled - n_previous) / nullif(n_previous, 0) AS growth, mean_3_years
FROM compared
