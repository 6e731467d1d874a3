"""End-to-end jobs that read export files and write reports and staging tables."""
