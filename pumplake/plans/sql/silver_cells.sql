-- Every silver value with its row's position, before and after interpolation.
WITH grid_cells AS (
    FROM (
        SELECT *, row_number() OVER (PARTITION BY pozo, numero_equipo ORDER BY ts,
            caudal NULLS FIRST, corriente NULLS FIRST, frecuencia NULLS FIRST, presion NULLS FIRST,
            presion_descarga NULLS FIRST, temperatura NULLS FIRST, vibracion NULLS FIRST, voltaje NULLS FIRST) AS pos
        FROM $resample_grid
    ) UNPIVOT INCLUDE NULLS (measured FOR sensor IN (
        caudal, corriente, frecuencia, presion, presion_descarga, temperatura, vibracion, voltaje))
)
FROM $interpolated_cells
