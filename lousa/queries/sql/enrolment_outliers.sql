WITH changes AS (
    SELECT n.nu_ano_censo, n.co_entidade, n.qt_mat_total, b.qt_mat_total AS previous_total,
           ln(n.qt_mat_total / b.qt_mat_total) AS change
    FROM current_records n
    JOIN current_records b ON b.co_entidade = n.co_entidade AND b.nu_ano_censo + 1 = n.nu_ano_censo
    WHERE n.qt_mat_total > 0 AND b.qt_mat_total > 0
), centred AS (
    SELECT *, change - median(change) OVER (PARTITION BY nu_ano_censo) AS gap FROM changes
)
SELECT nu_ano_censo, co_entidade, qt_mat_total, previous_total,
       0.6745 * gap / nullif(median(abs(gap)) OVER (PARTITION BY nu_ano_censo), 0) AS score
FROM centred
QUALIFY abs(score) > 3.5
