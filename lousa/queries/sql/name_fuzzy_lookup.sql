WITH closest AS (
    SELECT search_id, co_entidade, CAST(levenshtein(w.folded, k.folded) AS INTEGER) AS distance
    FROM name_searches
    JOIN current_records USING (co_municipio)
    JOIN folded_names w ON w.text = wanted_name
    JOIN folded_names k ON k.text = no_entidade
    WHERE nu_ano_censo = 2025 AND w.folded <> '' AND k.folded <> ''
    QUALIFY distance <= 3 AND distance = min(distance) OVER (PARTITION BY search_id)
)
SELECT search_id, min(co_entidade) AS co_entidade, min(distance) AS distance,
       count(co_entidade) AS n_tied
FROM name_searches LEFT JOIN closest USING (search_id)
GROUP BY search_id
