"""Models of extubation failure."""
