"""Column expressions: safe parsing, exact money arithmetic, validity ranges and text keys."""
