"""Column-level rules: each function takes and returns ``Column`` expressions, so
the rules run inside Spark's generated code with no Python in the data path."""
