-- Wells with a pump of each brand on each local day.
WITH stays AS (
    SELECT pozo, coalesce(nullif(lower(trim(marca_bomba, ' ')), ''), 'unknown') AS brand,
           timezone('America/Mexico_City', fecha_entrada_operacion)::DATE AS first_day,
           timezone('America/Mexico_City', fecha_salida_operacion)::DATE AS last_day
    FROM equipos WHERE coalesce(fecha_entrada_operacion <= fecha_salida_operacion, fecha_entrada_operacion IS NOT NULL)
)
SELECT fecha, brand, count(DISTINCT pozo) AS wells, count(DISTINCT pozo) FILTER (fecha = first_day) AS wells_installed,
       count(DISTINCT pozo) FILTER (fecha = last_day) AS wells_pulled
FROM (
    SELECT *, unnest(generate_series(first_day, least(last_day, DATE '2023-08-31'), INTERVAL 1 DAY))::DATE AS fecha
        FROM stays
) GROUP BY ALL
