"""Statistical models of the factors that drive annual charges."""
