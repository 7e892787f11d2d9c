WITH pairs AS (
    SELECT search_id, c.co_entidade,
           regexp_full_match(name_pattern, '[\p{L}0-9 ]+(\|[\p{L}0-9 ]+)*') AS is_valid,
           list_bool_or([contains(lower(no_entidade), term)
                         FOR term IN string_split(lower(name_pattern), '|')]) AS is_match
    FROM name_searches s
    LEFT JOIN current_records c ON c.co_municipio = s.co_municipio AND nu_ano_censo = 2025
), counted AS (
    SELECT search_id, count(co_entidade) AS n_candidates,
           CASE WHEN is_valid THEN count(*) FILTER (is_match) END AS n_matches,
           min(co_entidade) FILTER (is_match) AS smallest
    FROM pairs
    GROUP BY search_id, is_valid
)
SELECT search_id,
       CASE WHEN n_matches IS NULL THEN 'invalid' WHEN n_matches = 0 THEN 'none'
            WHEN n_matches = 1 THEN 'unique' ELSE 'ambiguous' END AS status,
       n_candidates, n_matches, CASE WHEN n_matches = 1 THEN smallest END AS co_entidade
FROM counted
