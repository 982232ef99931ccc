"""The social network's tables, vault model, constraints and shared facts."""
