"""Column expressions for text, time and RDF terms, all made of built-in functions."""
