SELECT CAST(changed_at AS DATE) AS day, update_id, co_entidade, op, changed_at
FROM school_updates
WHERE changed_at >= TIMESTAMP '2026-07-06' AND changed_at < TIMESTAMP '2026-07-09'
