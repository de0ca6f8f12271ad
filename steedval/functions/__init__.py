"""Column expressions: field parsers for listing and ad-cell text, and the page cell extractor."""
