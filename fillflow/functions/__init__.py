"""Column expressions for timestamps, monetary amounts, fill fields and CSV fields."""
