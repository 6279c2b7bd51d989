"""Data quality checks for inputs, ledgers and usage."""
