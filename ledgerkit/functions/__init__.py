"""Column expressions used by the cleaning and billing operators."""
