-- Per school code and year, the row with the greatest record id.
SELECT *
FROM schools
WHERE co_entidade IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY co_entidade, nu_ano_censo ORDER BY record_id DESC) = 1
