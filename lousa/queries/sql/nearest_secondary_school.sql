-- Measures every origin against every target, which only small tables allow.
WITH located AS (
    SELECT *, radians(nu_latitude) AS lat, radians(nu_longitude) AS lon
    FROM current_records
    WHERE nu_ano_censo = 2025 AND tp_situacao = 1
      AND nu_latitude BETWEEN -90 AND 90 AND nu_longitude BETWEEN -180 AND 180
), pairs AS (
    SELECT o.co_entidade, t.co_entidade AS nearest_entidade,
           sin((t.lat - o.lat) / 2) ** 2
               + cos(o.lat) * cos(t.lat) * sin((t.lon - o.lon) / 2) ** 2 AS haversine
    FROM located o
    LEFT JOIN located t ON t.tp_dependencia IN (1, 2, 3) AND t.qt_mat_medio > 0
    WHERE o.tp_localizacao = 2 AND o.qt_mat_fundamental > 0
)
SELECT co_entidade, nearest_entidade,
       2 * 6371 * asin(sqrt(CASE WHEN haversine > 1 THEN 1 ELSE haversine END)) AS distance_km
FROM pairs
QUALIFY row_number() OVER (
    PARTITION BY co_entidade ORDER BY round(distance_km, 6), nearest_entidade) = 1
