"""Column expressions: parsing, validation, canonical names and report math."""
