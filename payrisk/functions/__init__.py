"""Column expressions and ordering helpers that stay inside the JVM."""
