"""Column expressions shared by the analyses: predicates, damage parsing, casualties."""
