"""Ingestion of landed CSV files into raw tables: discovery, audits, typed reads and loads."""
