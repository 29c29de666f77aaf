SELECT * FROM {{measured_events}} WHERE ts >= TIMESTAMP '2025-07-24'
