"""Column expressions: parsing of untrusted text, division and rounding."""
