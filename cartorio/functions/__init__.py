"""Column expressions. Each takes columns and returns one, and runs inside the JVM."""
