"""Column expressions built from Spark built-ins; they stay inside whole-stage codegen."""
