"""Jobs: each reads its tables from a folder, composes operators, and returns or writes the result."""
