"""Data-quality checks over the bank and shop tables."""
