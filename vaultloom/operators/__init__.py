"""Relational operators that return exact results under heavy key skew."""
