"""Build and publish monthly reports and account statements."""
