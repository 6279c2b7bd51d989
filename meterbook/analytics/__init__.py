"""Revenue, prepayment and usage analyses."""
