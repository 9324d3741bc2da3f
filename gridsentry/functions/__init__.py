"""Column expressions: time arithmetic, exact statistics, record parsing, nominal curves."""
