"""End-to-end jobs that read inputs, apply operators and keep stored tables up to date."""
