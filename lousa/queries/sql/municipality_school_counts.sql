WITH national AS (
    SELECT nu_ano_censo, count(*) AS n_national FROM schools GROUP BY ALL
), places AS (
    SELECT co_municipio, no_municipio,
           unnest((SELECT list(nu_ano_censo) FROM national)) AS nu_ano_censo
    FROM municipalities
)
SELECT co_municipio, nu_ano_censo, no_municipio, count(record_id) AS n_records,
       count(DISTINCT co_entidade) AS n_schools, n_national,
       format('{:,}', n_national) AS n_national_text, count(record_id) / n_national AS share
FROM places
JOIN national USING (nu_ano_censo)
LEFT JOIN schools USING (co_municipio, nu_ano_censo)
GROUP BY co_municipio, nu_ano_censo, no_municipio, n_national
