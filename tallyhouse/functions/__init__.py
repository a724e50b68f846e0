"""Column expressions shared by the jobs. All are built-in expressions; none runs Python."""
