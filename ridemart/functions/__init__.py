"""Column expressions for wall-clock time, exact monetary arithmetic and display formatting."""
