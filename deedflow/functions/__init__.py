"""Column expressions shared by the operators: dates, text and sales business rules."""
