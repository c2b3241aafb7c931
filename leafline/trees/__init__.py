"""Decision tree training, persistence, scoring and explanation."""
