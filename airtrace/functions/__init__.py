"""Column expression helpers that take column names or SQL expressions as arguments."""
