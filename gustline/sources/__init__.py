"""Readers and writers for the warehouse's ingestion and export formats."""
