"""Graph model definitions: node types, predicates and the built-in mappings."""
