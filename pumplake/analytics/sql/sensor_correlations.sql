-- Pearson's correlation of every two sensors of a well.
WITH cells AS MATERIALIZED (
    FROM (SELECT *, row_number() OVER () AS id FROM sensor_data) UNPIVOT (valor FOR sensor IN (
        caudal, corriente, frecuencia, presion, presion_descarga, temperatura, vibracion, voltaje))
    WHERE isfinite(valor)
)
SELECT a.pozo, a.sensor AS sensor_a, b.sensor AS sensor_b, count(*) AS points,
       if(count(DISTINCT a.valor) > 1 AND count(DISTINCT b.valor) > 1, corr(a.valor, b.valor), NULL) AS correlation
FROM cells a JOIN cells b ON a.id = b.id AND a.sensor < b.sensor
GROUP BY ALL HAVING count(*) >= 2
