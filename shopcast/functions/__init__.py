"""Column expressions: text parsing, time conversion and calendar parts."""
