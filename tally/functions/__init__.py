"""Column expressions: dates and ages, value cleaning, HTML extraction, forms."""
