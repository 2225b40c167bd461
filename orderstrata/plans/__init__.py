"""Idempotent batch jobs. Each reads and writes the tables of one environment."""
