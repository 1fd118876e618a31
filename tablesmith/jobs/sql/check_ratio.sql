-- Energy per tonne in the template band (2.5-3.5) and the mining domain band (2-4).
WITH r(rule, lo, hi, empty_ok) AS (VALUES ('proportional', 2.5, 3.5, false), ('mining_domain', 2.0, 4.0, true)),
e AS (SELECT * FROM mine_production WHERE tonnage > 0 AND NOT isnan(tonnage))
SELECT rule, count(e.tonnage)::BIGINT AS eligible,
       count(e.tonnage) FILTER (WHERE energy_used IS NULL OR isnan(energy_used) OR energy_used / tonnage < lo OR energy_used / tonnage > hi)::BIGINT AS violations,
       CASE WHEN count(e.tonnage) > 0 THEN count(e.tonnage) FILTER (WHERE energy_used IS NULL OR isnan(energy_used) OR energy_used / tonnage < lo OR energy_used / tonnage > hi) = 0
            ELSE any_value(empty_ok) END AS valid
FROM r LEFT JOIN e ON true GROUP BY rule
