-- Recounts every municipality from scratch at the end of every day.
WITH days AS (
    SELECT CAST(received_at AS DATE) AS day FROM school_updates UNION SELECT DATE '1900-01-01'
), history AS (
    SELECT co_entidade, op, changed_at, update_id, co_municipio, qt_mat_total,
           CAST(received_at AS DATE) AS known_from
    FROM valid_updates
    UNION ALL
    SELECT co_entidade, 'U', NULL, NULL, co_municipio, qt_mat_total, DATE '1900-01-01'
    FROM current_records
    WHERE nu_ano_censo = 2025
), winners AS (
    SELECT * FROM days JOIN history ON known_from <= day
    QUALIFY row_number() OVER (
        PARTITION BY day, co_entidade ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
), totals AS (
    SELECT day, co_municipio, count(co_entidade) AS n_schools,
           CAST(coalesce(sum(qt_mat_total), 0) AS BIGINT) AS n_enrolled
    FROM (
        SELECT co_municipio, unnest((SELECT list(day) FROM days)) AS day
        FROM (SELECT DISTINCT co_municipio FROM history WHERE co_municipio IS NOT NULL)
    )
    LEFT JOIN (SELECT * FROM winners WHERE op = 'U') USING (day, co_municipio)
    GROUP BY ALL
)
SELECT *, n_schools - lag(n_schools) OVER by_day AS schools_change,
       n_enrolled - lag(n_enrolled) OVER by_day AS enrolled_change
FROM totals
WINDOW by_day AS (PARTITION BY co_municipio ORDER BY day)
QUALIFY schools_change <> 0 OR enrolled_change <> 0
