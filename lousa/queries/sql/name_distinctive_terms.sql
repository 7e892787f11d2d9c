WITH occurrences AS (
    SELECT co_entidade, co_municipio, unnest(words) AS term
    FROM current_records JOIN folded_names ON text = no_entidade
    WHERE nu_ano_censo = 2025
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS n_national,
           nullif(count(co_municipio) OVER (PARTITION BY term, co_municipio), 0) AS n_local
    FROM occurrences
)
SELECT co_entidade,
       CAST(row_number() OVER (PARTITION BY co_entidade ORDER BY n_national, term) AS INTEGER)
           AS term_rank,
       term, n_national, n_local
FROM counted
QUALIFY term_rank <= 3
