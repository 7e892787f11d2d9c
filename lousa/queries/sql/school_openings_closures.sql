WITH active AS (
    SELECT co_entidade, nu_ano_censo, co_municipio,
           min(nu_ano_censo) OVER (PARTITION BY co_entidade) AS first_year
    FROM current_records
    WHERE tp_situacao = 1 AND co_municipio IS NOT NULL
), moves AS (
    SELECT coalesce(n.nu_ano_censo, b.nu_ano_censo + 1) AS nu_ano_censo, n.first_year,
           n.co_municipio AS place_now, b.co_municipio AS place_before,
           unnest(list_distinct([n.co_municipio, b.co_municipio])) AS co_municipio
    FROM active n
    FULL JOIN active b ON b.co_entidade = n.co_entidade AND b.nu_ano_censo + 1 = n.nu_ano_censo
)
SELECT co_municipio, nu_ano_censo,
       count(*) FILTER (place_now = co_municipio) AS n_active,
       count(*) FILTER (first_year = nu_ano_censo) AS n_opened,
       count(*) FILTER (place_before IS NULL AND first_year < nu_ano_censo) AS n_reopened,
       count(*) FILTER (place_before <> co_municipio) AS n_moved_in,
       count(*) FILTER (place_now <> co_municipio) AS n_moved_out,
       count(*) FILTER (place_now IS NULL) AS n_closed
FROM moves
WHERE nu_ano_censo BETWEEN 2020 AND 2025
GROUP BY co_municipio, nu_ano_censo
