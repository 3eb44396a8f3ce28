"""Versioned tables with change feeds, and the steps that move data between them."""
