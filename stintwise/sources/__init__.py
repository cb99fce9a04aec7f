"""Read input tables and write results on a shared file system."""
