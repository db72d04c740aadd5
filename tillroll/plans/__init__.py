"""End-to-end batch jobs that write reports and tables and can resume after a stop."""
