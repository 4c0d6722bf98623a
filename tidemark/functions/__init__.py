"""Column expressions shared by the operators: clock conversions, log line
fields and exact-text JSON images."""
