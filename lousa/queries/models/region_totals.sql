-- Delivered records and their pupils per region and year.
-- Summing per municipality first keeps a crowded municipality out of the join.
WITH local AS (
    SELECT co_municipio, nu_ano_censo, count(*) AS n_records, sum(qt_mat_total) AS n_enrolled
    FROM schools
    GROUP BY co_municipio, nu_ano_censo
)
SELECT no_regiao, nu_ano_censo, sum(n_records) AS n_records, sum(n_enrolled) AS n_enrolled
FROM local JOIN municipalities USING (co_municipio)
GROUP BY no_regiao, nu_ano_censo
