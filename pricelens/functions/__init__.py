"""Column expressions shared by the operators, so that each business rule is defined once."""
