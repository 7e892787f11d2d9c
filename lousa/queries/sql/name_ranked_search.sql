WITH census AS (
    SELECT * FROM current_records WHERE nu_ano_censo = 2025
), weighted AS (
    SELECT *, ln((SELECT count(*) FROM census) / count(*) OVER (PARTITION BY word)) AS weight
    FROM (
        SELECT co_entidade, co_municipio, unnest(words) AS word
        FROM census JOIN folded_names ON text = no_entidade
    )
), scored AS (
    SELECT search_id, co_entidade, CAST(count(*) AS INTEGER) AS n_shared, sum(weight) AS score
    FROM (
        SELECT search_id, co_municipio, unnest(words) AS word
        FROM name_searches JOIN folded_names ON text = wanted_name
    )
    JOIN weighted USING (co_municipio, word)
    GROUP BY ALL
)
SELECT search_id,
       CAST(row_number() OVER (
           PARTITION BY search_id ORDER BY round(score, 6) DESC, co_entidade) AS INTEGER) AS hit_rank,
       co_entidade, n_shared, score
FROM scored
QUALIFY hit_rank <= 3
