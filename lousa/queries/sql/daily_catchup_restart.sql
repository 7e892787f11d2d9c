SELECT CAST(midnight AS DATE) AS day, midnight + INTERVAL 1 DAY AS run_after,
       CASE WHEN midnight < TIMESTAMP '2026-06-24' THEN 1 ELSE 2 END AS attempt,
       count(update_id) AS n_rows, count(DISTINCT update_id) AS n_updates
FROM range(TIMESTAMP '2026-06-10', TIMESTAMP '2026-07-09', INTERVAL 1 DAY) AS due(midnight)
LEFT JOIN (SELECT * FROM school_updates WHERE received_at <= TIMESTAMP '2026-07-09 18:22:00')
       ON CAST(changed_at AS DATE) = CAST(midnight AS DATE)
GROUP BY midnight
