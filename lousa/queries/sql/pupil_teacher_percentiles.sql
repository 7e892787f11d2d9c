SELECT nu_ano_censo, co_entidade, ratio, count(*) OVER peers AS n_peers,
       percent_rank() OVER (peers ORDER BY ratio) AS percentile,
       median(ratio) OVER peers AS peer_median
FROM (SELECT *, qt_mat_total / qt_docentes AS ratio FROM current_records)
WHERE qt_mat_total > 0 AND qt_docentes > 0
  AND tp_dependencia BETWEEN 1 AND 4 AND tp_localizacao BETWEEN 1 AND 2
WINDOW peers AS (PARTITION BY nu_ano_censo, tp_dependencia, tp_localizacao)
