"""Column expressions. Each takes column names or SQL expressions as strings and supports Spark code generation."""
