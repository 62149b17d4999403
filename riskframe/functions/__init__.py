"""Column expressions: parsing, text normalization, arithmetic and banding."""
