"""Data sources and storage for orders: tables, landed files and synthetic data."""
