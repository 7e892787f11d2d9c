WITH so_far AS (
    SELECT 1 AS batch_no, * FROM school_updates WHERE received_at < TIMESTAMP '2026-07-01'
    UNION ALL
    SELECT 2, * FROM school_updates
), published AS (
    SELECT 'edit_log' AS table_name, * FROM so_far
    UNION ALL
    SELECT DISTINCT 'edits_by_day', * FROM so_far WHERE changed_at IS NOT NULL
    UNION ALL
    SELECT 'school_state', * FROM so_far
    WHERE op IN ('U', 'D') AND co_entidade IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_no, co_entidade ORDER BY changed_at DESC, update_id DESC) = 1
        AND op = 'U'
)
SELECT batch_no, table_name, co_municipio, count(*) AS n_rows,
    coalesce(sum(qt_mat_total), 0)::BIGINT AS n_enrolled, max(update_id) AS max_update_id
FROM published
GROUP BY ALL
