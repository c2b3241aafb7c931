"""DataFrame operations that do not depend on a particular table."""
