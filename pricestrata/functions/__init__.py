"""Column expressions: they build no plan of their own and start no job."""
