"""Machine learning models trained on the social network tables."""
