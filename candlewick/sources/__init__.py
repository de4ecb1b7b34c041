"""I/O for input tables, landing files, stored tables and shared scratch space."""
