"""Column expressions: boundary date math, number parsing, code sets, text order."""
