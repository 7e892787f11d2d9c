SELECT co_entidade, co_uf, tp_dependencia, tp_localizacao, count(*) OVER stratum AS n_stratum,
       CAST(ceil(n_stratum / 20) AS BIGINT) AS n_sampled, n_stratum / n_sampled AS weight
FROM current_records
WHERE nu_ano_censo = 2025 AND tp_situacao = 1
WINDOW stratum AS (PARTITION BY co_uf, tp_dependencia, tp_localizacao)
QUALIFY row_number() OVER (stratum ORDER BY sha256('audit:' || co_entidade)) <= n_sampled
