"""Data quality checks and profiling for pulls, the lake and the warehouse."""
