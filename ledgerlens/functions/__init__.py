"""Column expressions: cleaning rules, category rules and vector helpers."""
