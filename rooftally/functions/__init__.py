"""Column expressions for CSV cells, free text, addresses and URLs, plus a Python HTML parser."""
