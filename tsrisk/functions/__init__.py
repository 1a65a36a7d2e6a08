"""Column expressions for numbers, timestamps, JSON parsing, risk scoring and message formatting."""
