WITH census AS (
    SELECT * FROM current_records WHERE nu_ano_censo = 2025
), winners AS (
    SELECT * FROM valid_updates
    QUALIFY row_number() OVER (PARTITION BY co_entidade ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT co_entidade, co_municipio, no_entidade, tp_dependencia, tp_localizacao, qt_mat_total,
       CASE WHEN co_entidade IN (SELECT co_entidade FROM census) THEN 'updated' ELSE 'inserted' END
           AS origin,
       update_id
FROM winners
WHERE op = 'U'
UNION ALL
SELECT co_entidade, co_municipio, no_entidade, tp_dependencia, tp_localizacao, qt_mat_total,
       'census', NULL
FROM census ANTI JOIN winners USING (co_entidade)
