"""Column expressions shared by the operators. All are built in and none depends on the session time zone."""
