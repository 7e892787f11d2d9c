WITH RECURSIVE sites AS (
    SELECT DISTINCT co_entidade, co_municipio, n.folded AS name, a.folded AS address
    FROM current_records
    JOIN folded_names n ON n.text = no_entidade
    JOIN folded_names a ON a.text = ds_endereco
    WHERE n.folded <> '' AND a.folded <> ''
), recodings AS (
    SELECT co_entidade AS a, co_entidade_anterior AS b
    FROM current_records
    WHERE co_entidade_anterior IN (SELECT co_entidade FROM current_records)
), links AS (
    SELECT a, b FROM recodings
    UNION SELECT b, a FROM recodings
    UNION SELECT x.co_entidade, y.co_entidade
          FROM sites x JOIN sites y USING (co_municipio, name, address)
), reachable AS (
    SELECT co_entidade, co_entidade AS reached FROM current_records
    UNION
    SELECT co_entidade, b FROM reachable JOIN links ON a = reached
)
SELECT co_entidade, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY co_entidade
