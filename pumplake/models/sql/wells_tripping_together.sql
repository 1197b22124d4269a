-- Groups of wells linked by at least three common trip instants.
WITH RECURSIVE trips AS (
    SELECT DISTINCT pozo, fecha_inicio FROM eventos WHERE lower(trim(categoria_principal, ' ')) = 'no programado'
), links AS (
    SELECT a.pozo, b.pozo AS other FROM trips a JOIN trips b USING (fecha_inicio)
    WHERE a.pozo <> b.pozo GROUP BY ALL HAVING count(*) >= 3
), reached AS (
    SELECT DISTINCT pozo, pozo AS member FROM eventos
    UNION SELECT reached.pozo, other FROM reached JOIN links ON links.pozo = member
)
SELECT pozo, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.pozo = reached.pozo) AS linked_wells
FROM reached GROUP BY pozo
