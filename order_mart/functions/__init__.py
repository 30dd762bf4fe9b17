"""Column-level functions: working-day arithmetic and the report's business rules."""
