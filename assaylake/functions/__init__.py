"""Column expressions for laboratory data formats and business rules."""
