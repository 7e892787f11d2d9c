SELECT nu_ano_censo, co_entidade, record_id, co_municipio, no_entidade, qt_mat_total,
       n_rows, n_versions
FROM current_records
JOIN (
    SELECT nu_ano_censo, co_entidade, count(*) AS n_rows, count(DISTINCT record_id) AS n_versions
    FROM schools
    GROUP BY ALL
) USING (nu_ano_censo, co_entidade)
