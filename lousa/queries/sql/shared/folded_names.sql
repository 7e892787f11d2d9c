-- Every name and address, with its folded form, its distinct words and its distinct trigrams.
WITH texts AS (
    SELECT no_entidade AS text FROM schools
    UNION SELECT ds_endereco FROM schools
    UNION SELECT wanted_name FROM name_searches
), split AS (
    SELECT text, regexp_extract_all(strip_accents(upper(text)), '[A-Z0-9]+') AS runs
    FROM texts
    WHERE text IS NOT NULL
), joined AS (
    SELECT text, coalesce(array_to_string(runs, ' '), '') AS folded, list_distinct(runs) AS words
    FROM split
)
SELECT *, list_distinct([substr(folded, i, 3) FOR i IN range(1, length(folded) - 1)]) AS trigrams
FROM joined
