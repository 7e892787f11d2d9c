WITH marked AS (
    SELECT *, changed_at > lag(changed_at) OVER in_order + INTERVAL 30 MINUTE AS after_pause
    FROM valid_updates
    WINDOW in_order AS (PARTITION BY co_entidade ORDER BY changed_at, update_id)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
               PARTITION BY co_entidade ORDER BY changed_at, update_id) AS session_no
    FROM marked
)
SELECT co_entidade, min(changed_at) AS started_at, max(changed_at) AS ended_at,
       count(*) AS n_updates, last(update_id ORDER BY changed_at, update_id) AS last_update_id
FROM numbered
GROUP BY co_entidade, session_no
