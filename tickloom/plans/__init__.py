"""Query plan helpers that mitigate data skew by spreading hot keys across tasks."""
