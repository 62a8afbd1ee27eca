"""Column-level helpers: JSON variants, text folding, label parsing, geography."""
