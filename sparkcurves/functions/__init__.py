"""Column expressions, all made of built-in functions so that they run in generated code."""
