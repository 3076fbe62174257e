"""Column expressions and the small value types that parameterise them."""
