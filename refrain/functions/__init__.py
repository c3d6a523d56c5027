"""Column expressions for field parsing, tokenization, scores and sketches."""
