"""Column expressions shared by the readers and operators."""
