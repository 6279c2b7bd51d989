"""Billing rules for usage attribution, exclusions, credits and payments."""
