"""Column expressions for dates, monetary measures, CSV parsing and text normalisation."""
