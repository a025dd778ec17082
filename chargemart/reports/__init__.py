"""Cost reports over the warehouse and the normalized tables."""
