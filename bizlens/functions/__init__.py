"""Column-expression helpers and small numeric routines."""
