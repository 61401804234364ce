SELECT * EXCLUDE (step) FROM ip_registry_steps WHERE step = DATE '2026-02-20'
