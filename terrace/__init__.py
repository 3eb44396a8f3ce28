"""Incrementally maintained landing, bronze, silver and gold tables on plain Spark."""
