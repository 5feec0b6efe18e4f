"""Column expressions: pure functions from Columns to Columns, evaluated on the JVM."""
