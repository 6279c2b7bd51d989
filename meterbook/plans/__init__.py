"""Jobs that chain the billing rules: billing, the monthly close and the backfill."""
