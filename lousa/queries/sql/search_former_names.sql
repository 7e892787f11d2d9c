WITH marked AS (
    SELECT *, coalesce(regexp_matches(folded, 'INTEGRA|LAGOA'), false) AS is_match
    FROM current_records LEFT JOIN folded_names ON text = no_entidade
)
SELECT co_entidade,
       min(nu_ano_censo) FILTER (is_match) AS first_match_year,
       max(nu_ano_censo) FILTER (is_match) AS last_match_year,
       arg_max(no_entidade, nu_ano_censo) FILTER (is_match) AS matched_name,
       max(nu_ano_censo) AS latest_year,
       arg_max_null(no_entidade, nu_ano_censo) AS latest_name,
       arg_max_null(co_municipio, nu_ano_censo) AS co_municipio,
       arg_max(is_match, nu_ano_censo) AS still_matches
FROM marked
GROUP BY co_entidade
HAVING bool_or(is_match)
