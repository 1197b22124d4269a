-- Each run's readings on its 10-minute grid, interpolated.
SELECT * EXCLUDE (pos) FROM (
    PIVOT $silver_cells
    ON sensor IN ('caudal', 'corriente', 'frecuencia', 'presion', 'presion_descarga', 'temperatura', 'vibracion',
        'voltaje')
    USING any_value(valor) GROUP BY pozo, numero_equipo, ts, pos
)
