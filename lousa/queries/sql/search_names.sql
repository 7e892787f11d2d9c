SELECT co_entidade, no_entidade, tp_dependencia, tp_localizacao
FROM schools
WHERE nu_ano_censo = 2025 AND co_municipio = 2932408
  AND regexp_matches(no_entidade, 'INTEGRA|LAGOA', 'i')
