"""Data profiling and key checks for source tables, run before modelling."""
