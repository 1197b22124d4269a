-- Each numbered run's last delivered record, or else its greatest bronze row.
SELECT pozo, numero_equipo, modelo_bomba, marca_bomba, modelo_motor,
       fecha_entrada_operacion, fecha_salida_operacion, delivery_id
FROM (FROM equipos UNION ALL BY NAME FROM $delivered_records WHERE bronze_table = 'equipos')
WHERE numero_equipo IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pozo, numero_equipo ORDER BY
    arrived_at DESC NULLS LAST, delivery_id DESC, record_number DESC,
    fecha_entrada_operacion DESC NULLS LAST, fecha_salida_operacion DESC NULLS LAST,
    modelo_bomba DESC NULLS LAST, marca_bomba DESC NULLS LAST, modelo_motor DESC NULLS LAST) = 1
