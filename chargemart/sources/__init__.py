"""Read source files, and define, read and publish tables."""
