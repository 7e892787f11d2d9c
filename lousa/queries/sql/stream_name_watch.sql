SELECT u.co_entidade, update_id, changed_at, u.co_municipio, u.no_entidade,
       c.no_entidade AS census_name
FROM valid_updates u
LEFT JOIN current_records c ON c.co_entidade = u.co_entidade AND c.nu_ano_censo = 2025
WHERE op = 'U'
  AND regexp_matches(u.no_entidade, 'INTEGRA|LAGOA', 'i')
  AND NOT regexp_matches(coalesce(c.no_entidade, ''), 'INTEGRA|LAGOA', 'i')
QUALIFY row_number() OVER (PARTITION BY u.co_entidade ORDER BY changed_at, update_id) = 1
