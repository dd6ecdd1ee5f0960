"""Readers and writers for raw files, published tables and the serving database."""
