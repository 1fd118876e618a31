-- Station readings whose output is missing or above capacity.
SELECT count(*)::BIGINT AS checked,
       count(*) FILTER (WHERE power_output IS NULL OR isnan(power_output) OR max_capacity IS NULL OR isnan(max_capacity)
                        OR NOT (power_output <= max_capacity))::BIGINT AS violations,
       count(*) FILTER (WHERE power_output IS NULL OR isnan(power_output) OR max_capacity IS NULL OR isnan(max_capacity)
                        OR NOT (power_output <= max_capacity)) = 0 AS valid
FROM station_output
