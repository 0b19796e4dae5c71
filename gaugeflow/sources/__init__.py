"""Readers for the ingest tables, topics and the station API."""
