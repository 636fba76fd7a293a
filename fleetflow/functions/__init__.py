"""Column-expression helpers: JSON field reads, number text, time parsing, geometry."""
