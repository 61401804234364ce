SELECT * EXCLUDE (step) FROM device_registry_steps WHERE step = DATE '2026-02-20'
