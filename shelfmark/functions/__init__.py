"""Column expressions: text cleaning, lenient casts, dates, paths and strict JSON."""
