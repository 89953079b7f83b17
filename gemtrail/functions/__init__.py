"""Column expressions: parsing, calendar labels, alloy names, addresses and HTML."""
