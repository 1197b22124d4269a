-- Each well's latest run and number of runs.
SELECT pozo, fecha_entrada_operacion AS fecha_entrada, fecha_salida_operacion AS ultima_salida,
       estado_equipo AS estado_actual, count(DISTINCT [numero_equipo]) OVER (PARTITION BY pozo) AS cantidad_equipos
FROM $silver_runs
QUALIFY row_number() OVER (PARTITION BY pozo ORDER BY
    fecha_entrada_operacion DESC NULLS FIRST, numero_equipo DESC NULLS LAST,
        fecha_salida_operacion DESC NULLS FIRST) = 1
