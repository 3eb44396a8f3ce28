"""Regression, estimation and clustering over table rows."""
