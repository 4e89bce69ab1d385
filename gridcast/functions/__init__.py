"""Column expressions: time text, hour rounding, calendar terms and energy totals."""
