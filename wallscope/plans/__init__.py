"""Query plans: pure DataFrame -> DataFrame functions, one per feature table."""
