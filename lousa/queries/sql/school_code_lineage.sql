WITH RECURSIVE codes AS (
    SELECT co_entidade AS code, arg_max(co_entidade_anterior, nu_ano_censo) AS predecessor
    FROM current_records
    GROUP BY co_entidade
), walks AS (
    SELECT code AS co_entidade, code AS reached, [code] AS seen FROM codes
    UNION ALL
    SELECT co_entidade, predecessor, list_append(seen, predecessor)
    FROM walks JOIN codes ON code = reached
    WHERE NOT list_contains(seen, predecessor)
), ended AS (
    SELECT co_entidade, reached, CAST(len(seen) - 1 AS INTEGER) AS depth,
           CASE WHEN code IS NULL THEN 'unknown_root' ELSE 'resolved' END AS status
    FROM walks LEFT JOIN codes ON code = reached
    WHERE predecessor IS NULL
)
SELECT code AS co_entidade, reached AS root_entidade, depth, coalesce(status, 'loop') AS status
FROM codes LEFT JOIN ended ON co_entidade = code
