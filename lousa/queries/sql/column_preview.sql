WITH counts AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM schools) ON COLUMNS(*) INTO NAME column_name VALUE n_present
), positions AS (
    SELECT column_name, CAST(row_number() OVER () AS INTEGER) AS ordinal FROM (DESCRIBE schools)
)
SELECT ordinal, column_name, n_present, (SELECT count(*) FROM schools) AS n_rows
FROM positions JOIN counts USING (column_name)
WHERE ordinal <= 30
