SELECT * FROM schools WHERE co_municipio = 2932408
