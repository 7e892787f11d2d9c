WITH states AS (
    SELECT * FROM valid_updates
    UNION ALL BY NAME
    SELECT *, 'U' AS op FROM current_records WHERE nu_ano_censo = 2025
), fields AS (
    SELECT update_id, co_entidade, changed_at, op,
           unnest(['co_municipio', 'no_entidade', 'tp_dependencia', 'tp_localizacao',
                   'qt_mat_total']) AS field,
           unnest([co_municipio::VARCHAR, no_entidade, tp_dependencia::VARCHAR,
                   tp_localizacao::VARCHAR, qt_mat_total::VARCHAR]) AS sent
    FROM states
), steps AS (
    SELECT update_id, field, co_entidade, changed_at,
           lag(CASE WHEN op = 'U' THEN sent END) OVER (
               PARTITION BY co_entidade, field ORDER BY changed_at NULLS FIRST, update_id
           ) AS old_value,
           CASE WHEN op = 'U' THEN sent END AS new_value
    FROM fields
)
SELECT * FROM steps WHERE update_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
