"""Column expressions: JSON decoding, time conversion, robust statistics, text."""
