"""Column expressions for text, arrays, scores, vectors and time, plus array helpers that run on executors."""
