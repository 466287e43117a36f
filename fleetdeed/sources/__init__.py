"""Read input tables and files, and store results, snapshots and intermediate tables."""
