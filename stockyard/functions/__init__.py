"""Column expressions: native Spark functions only, safe under ANSI mode."""
