"""Column expressions shared by several operators: word tokens, strict parsing, hashed stand-ins."""
