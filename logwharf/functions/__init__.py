"""Column expressions that strictly parse JSON, numbers and timestamps without failing the job on invalid input."""
