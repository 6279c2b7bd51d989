"""Usage billing for shared computing services, on Spark."""
