"""Ingestion of raw files into typed staging tables."""
