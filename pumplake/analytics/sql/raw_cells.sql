-- The bronze readings with one row per sensor value, each beside its row's current.
FROM (SELECT *, corriente AS amperes FROM sensor_data) UNPIVOT INCLUDE NULLS (valor FOR sensor IN (
    caudal, corriente, frecuencia, presion, presion_descarga, temperatura, vibracion, voltaje))
