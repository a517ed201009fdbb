"""Structured Streaming jobs: rentals merged by latest load as a signed change
log, live delay figures, retry de-duplication and continuous price scoring.

Every stream writes to a file sink with a checkpoint folder, so a restart
resumes from the last committed micro-batch without losing or repeating rows.
"""
