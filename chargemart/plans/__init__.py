"""Load plans: the jobs that write the staging, normalized and warehouse layers."""
