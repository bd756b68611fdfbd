"""Table-level operators, one module per analysis family."""
