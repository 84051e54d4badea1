"""Programs shipped to executors and run by SQL TRANSFORM."""
