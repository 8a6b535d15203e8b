"""Column expressions shared by all operators, using only built-in Spark functions."""
