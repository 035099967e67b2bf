"""Column expressions that run in the JVM and return null on malformed input instead of raising an error."""
