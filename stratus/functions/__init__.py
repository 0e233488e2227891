"""Column expressions used by the weather models."""
