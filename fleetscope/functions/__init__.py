"""Column expressions shared by the operators; all are Spark built-ins except the H3 cell."""
