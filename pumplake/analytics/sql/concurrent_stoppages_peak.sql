-- The most wells stopped at once on each day. The count can only rise at a stop, or be carried over midnight.
WITH instants AS (
    SELECT fecha_inicio AS instant FROM eventos
    UNION SELECT timezone('America/Mexico_City', unnest(generate_series(
        date_trunc('day', timezone('America/Mexico_City', fecha_inicio)),
        timezone('America/Mexico_City', fecha_fin), INTERVAL 1 DAY)))
    FROM eventos WHERE fecha_inicio < fecha_fin
)
SELECT timezone('America/Mexico_City', instant)::DATE AS fecha, count(DISTINCT pozo) AS peak_wells, instant AS peak_at
FROM instants JOIN eventos ON fecha_inicio <= instant AND instant < fecha_fin
GROUP BY instant QUALIFY row_number() OVER (PARTITION BY fecha ORDER BY peak_wells DESC, instant) = 1
