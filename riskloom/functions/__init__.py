"""Column expressions for missing values, seeded randomness, schema validation and lending calculations."""
