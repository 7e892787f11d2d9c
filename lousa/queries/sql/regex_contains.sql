SELECT record_id, co_entidade,
       coalesce(regexp_matches(no_entidade, 'integração|são josé', 'i'), false) AS is_match
FROM schools
