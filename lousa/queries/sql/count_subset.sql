SELECT count(*) AS n_total, count(*) FILTER (co_municipio = 2932408) AS n_subset FROM schools
