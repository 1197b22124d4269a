-- The columns of each run with at least 90% valid values.
FROM $sensor_coverage WHERE porcentaje_valido >= 0.9
