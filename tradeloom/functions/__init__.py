"""Column expressions for prices, CSV text, hashing and graph paths."""
