SELECT co_entidade, update_id, changed_at, op = 'D' AS is_deleted,
       CASE WHEN op = 'U' THEN co_municipio END AS co_municipio,
       CASE WHEN op = 'U' THEN no_entidade END AS no_entidade,
       CASE WHEN op = 'U' THEN tp_dependencia END AS tp_dependencia,
       CASE WHEN op = 'U' THEN tp_localizacao END AS tp_localizacao,
       CASE WHEN op = 'U' THEN qt_mat_total END AS qt_mat_total,
       count(*) OVER (PARTITION BY co_entidade) AS n_updates
FROM valid_updates
QUALIFY row_number() OVER (PARTITION BY co_entidade ORDER BY changed_at DESC, update_id DESC) = 1
