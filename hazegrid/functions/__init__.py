"""Column expressions for text parsing, UTC dates, range checks and map projections."""
