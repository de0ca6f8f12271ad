"""Query plans: each function of (spark, base_dir) reads stored tables and runs one job."""
