"""Read the lender's source tables and CSV files, and write results to shared storage."""
