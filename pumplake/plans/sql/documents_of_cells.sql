-- The daily documents made from the caller's cells.
SELECT pozo || '-' || numero_equipo || '-' || strftime(fecha, '%Y%m%d') AS id,
       string_agg(line, chr(10) ORDER BY ts, sensor, line) AS content, pozo, numero_equipo, fecha
FROM (
    SELECT *, strftime(timezone('America/Mexico_City', ts), '%Y-%m-%d %H:%M') || ' | ' || sensor || ': '
              || coalesce(if(isnan(valor), 'nan', valor::VARCHAR), 'null') AS line
    FROM $covered_cells WHERE numero_equipo IS NOT NULL
) GROUP BY pozo, numero_equipo, fecha
