-- The documents of each unplanned stoppage's day and of the day before.
WITH stops AS (
    SELECT DISTINCT pozo, numero_equipo, fecha_inicio FROM $silver_stoppages
    WHERE lower(trim(tipo_evento, ' ')) = 'no programado'
), documents AS (
    SELECT id, pozo, numero_equipo, fecha, len(string_split(content, chr(10))) AS line_count,
           len([line FOR line IN string_split(content, chr(10)) IF line LIKE '%: null']) AS null_lines
    FROM $gold_document_chunks
)
SELECT pozo, numero_equipo, fecha_inicio, id AS document_id,
       (timezone('America/Mexico_City', fecha_inicio)::DATE - fecha)::INTEGER AS days_before, line_count, null_lines
FROM stops JOIN documents USING (pozo, numero_equipo) WHERE days_before IN (0, 1)
