"""Column expressions shared by the operators: list items, labels, cells and time."""
