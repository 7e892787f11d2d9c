SELECT CAST(changed_at AS DATE) AS day, co_municipio,
       count(*) FILTER (in_time AND op = 'U') AS n_upserts,
       count(*) FILTER (in_time AND op = 'D') AS n_deletes,
       count(*) FILTER (in_time AND coalesce(op, '') NOT IN ('U', 'D')) AS n_other,
       count(*) FILTER (NOT in_time) AS n_too_late
FROM (SELECT DISTINCT *, received_at <= changed_at + INTERVAL 72 HOUR AS in_time FROM school_updates)
WHERE changed_at IS NOT NULL AND co_municipio IS NOT NULL
GROUP BY ALL
