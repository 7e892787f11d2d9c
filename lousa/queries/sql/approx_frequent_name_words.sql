SELECT word, count(*) AS approx_count, (SELECT count(no_entidade) FROM schools) AS n_names
FROM (SELECT unnest(words) AS word FROM schools JOIN folded_names ON text = no_entidade)
GROUP BY word
HAVING 100 * count(*) >= (SELECT count(no_entidade) FROM schools)
