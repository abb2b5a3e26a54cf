"""Column expressions: dates, text normalisation and geographic distance."""
