"""Column-level helpers. Each returns a Column and never reads the wall clock."""
