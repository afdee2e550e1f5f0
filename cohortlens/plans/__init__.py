"""The refresh pipeline: stage the reports, load them into a warehouse and audit the result."""
