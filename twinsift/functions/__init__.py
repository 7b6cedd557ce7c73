"""Column expressions for record text, tokens, payload values, identifiers and vectors."""
