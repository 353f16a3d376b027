"""Column expressions used across the library."""
