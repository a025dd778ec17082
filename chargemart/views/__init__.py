"""Lazy views of each layer, shared by loads, audits, reports and streams."""
