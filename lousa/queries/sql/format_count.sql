SELECT format('{:,}', count(*)) AS n_total_text FROM schools
