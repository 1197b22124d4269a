-- The Kaplan-Meier estimate per brand.
SELECT *, product(1 - pulled / at_risk) OVER (PARTITION BY brand ORDER BY life_days) AS survival
FROM (
    SELECT brand, life_days, (sum(count(*)) OVER (PARTITION BY brand ORDER BY life_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (is_pulled) AS pulled, count(*) FILTER (NOT is_pulled) AS censored
    FROM (SELECT *, floor(life)::INTEGER AS life_days FROM $run_lives) GROUP BY brand, life_days
)
