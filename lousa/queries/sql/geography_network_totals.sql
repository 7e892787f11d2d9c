WITH placed AS (
    SELECT nu_ano_censo, qt_mat_total, qt_docentes,
           unnest(['nation', 'region', 'state', 'municipality']) AS area_level,
           unnest(['all', no_regiao, m.co_uf::VARCHAR, m.co_municipio::VARCHAR]) AS place,
           CASE WHEN tp_dependencia BETWEEN 1 AND 4 THEN tp_dependencia::VARCHAR
                ELSE 'unknown' END AS own_network,
           CASE WHEN tp_localizacao BETWEEN 1 AND 2 THEN tp_localizacao::VARCHAR
                ELSE 'unknown' END AS own_location
    FROM current_records c LEFT JOIN municipalities m ON m.co_municipio = c.co_municipio
    WHERE tp_situacao = 1
)
SELECT nu_ano_censo, area_level, coalesce(place, 'unknown') AS area,
       coalesce(own_network, 'all') AS network, coalesce(own_location, 'all') AS location,
       count(*) AS n_schools, CAST(coalesce(sum(qt_mat_total), 0) AS BIGINT) AS n_enrolled,
       CAST(coalesce(sum(qt_docentes), 0) AS BIGINT) AS n_teachers
FROM placed
GROUP BY nu_ano_censo, area_level, place, CUBE (own_network, own_location)
