"""Entry points that bind the operators to stored tables, and shared storage helpers."""
