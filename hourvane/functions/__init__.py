"""Column expressions. Everything except the `json_walk` traversal helpers uses Spark built-ins."""
