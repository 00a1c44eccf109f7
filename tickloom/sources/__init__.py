"""Read input files and tables, and store results."""
