"""Workflows that chain the operators according to a run's settings."""
