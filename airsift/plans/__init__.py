"""Whole jobs composed from the operators: mart builds and refreshes, loads and cycles."""
