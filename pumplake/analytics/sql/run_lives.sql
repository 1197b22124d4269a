-- Each started run's brand, its life so far in days, and whether it was pulled.
SELECT coalesce(nullif(lower(trim(marca_bomba, ' ')), ''), 'unknown') AS brand,
       (epoch_us(least(fecha_salida_operacion, TIMESTAMPTZ '2023-09-01 00:00:00+00'))
        - epoch_us(fecha_entrada_operacion)) / 86400000000 AS life,
       coalesce(fecha_salida_operacion <= TIMESTAMPTZ '2023-09-01 00:00:00+00', false) AS is_pulled
FROM equipos WHERE life > 0
