"""Iterative algorithms over edge tables."""
