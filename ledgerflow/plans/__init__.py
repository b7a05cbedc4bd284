"""Whole billing runs composed from the operators."""
