"""Data quality audits of report inputs: file deliveries, duplicates, late arrivals and excluded records."""
