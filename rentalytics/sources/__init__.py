"""Readers and writers: declared table schemas, CSV round trips, workbook ingest
and the landing jobs that turn raw deliveries into typed tables."""
