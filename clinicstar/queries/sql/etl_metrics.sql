SELECT * FROM run_counters
