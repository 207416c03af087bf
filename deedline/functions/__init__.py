"""Column expressions: text cleaning, typed values, identifiers, names and links."""
