"""Column expressions and probability helpers shared by the jobs."""
