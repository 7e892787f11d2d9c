WITH dated AS (
    SELECT DISTINCT *, CAST(changed_at AS DATE) AS day,
           received_at >= CAST(changed_at AS DATE) + INTERVAL 1 DAY AS is_late
    FROM school_updates
    WHERE changed_at IS NOT NULL
)
SELECT day, count(*) AS n_updates, count(*) FILTER (is_late) AS n_late,
       count(*) FILTER (is_late) / count(*) AS late_share,
       count(DISTINCT co_entidade) FILTER (is_late) AS n_late_schools,
       coalesce(list_sort(list(DISTINCT CAST(received_at AS DATE)) FILTER (is_late)), [])
           AS reload_days,
       max(received_at) AS complete_at
FROM dated
GROUP BY day
