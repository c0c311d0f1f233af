"""Column builders: built-in Spark expressions only, so they stay inside code generation."""
