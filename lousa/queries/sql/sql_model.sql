SELECT m.no_regiao, s.nu_ano_censo, count(*) AS n_records,
       CAST(sum(s.qt_mat_total) AS BIGINT) AS n_enrolled
FROM schools s JOIN municipalities m ON m.co_municipio = s.co_municipio
GROUP BY m.no_regiao, s.nu_ano_censo
