"""Column expressions for money, months and names."""
