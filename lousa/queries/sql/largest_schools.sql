SELECT co_municipio, nu_ano_censo, CAST(row_number() OVER by_size AS INTEGER) AS size_rank,
       co_entidade, no_entidade, qt_mat_total,
       sum(qt_mat_total) OVER by_size / sum(qt_mat_total) OVER place AS cumulative_share
FROM current_records
WHERE co_municipio IS NOT NULL AND qt_mat_total > 0
WINDOW place AS (PARTITION BY co_municipio, nu_ano_censo),
       by_size AS (PARTITION BY co_municipio, nu_ano_censo ORDER BY qt_mat_total DESC, co_entidade)
QUALIFY size_rank <= 3
