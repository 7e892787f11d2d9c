WITH occurrences AS (
    SELECT co_entidade, co_municipio, len(trigrams) AS size, unnest(trigrams) AS trigram
    FROM current_records JOIN folded_names ON text = no_entidade
    WHERE nu_ano_censo = 2025
), pairs AS (
    SELECT a.co_entidade, co_municipio, b.co_entidade AS other_entidade,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM occurrences a JOIN occurrences b USING (co_municipio, trigram)
    WHERE a.co_entidade <> b.co_entidade
    GROUP BY a.co_entidade, co_municipio, b.co_entidade, a.size, b.size
)
SELECT *
FROM pairs
WHERE similarity >= 0.7
QUALIFY row_number() OVER (PARTITION BY co_entidade ORDER BY similarity DESC, other_entidade) = 1
