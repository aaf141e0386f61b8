"""Readers for the job's sources: tables, CSV lines, documents, JDBC."""
