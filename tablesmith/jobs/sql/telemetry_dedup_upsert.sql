-- One row per reading id: its earliest arrival.
SELECT * FROM equipment_telemetry QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at) = 1
