"""Models trained on usage data to support planning and bill validation."""
