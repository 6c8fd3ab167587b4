"""SQL expression builders and DataFrame helpers shared by the other packages."""
