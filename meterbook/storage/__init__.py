"""Storage utilities for writing results and intermediate data and overwriting previous output."""
