"""End-to-end jobs: each reads the business tables from a folder, runs the
operators and returns the result DataFrame (lazily, without collecting)."""
