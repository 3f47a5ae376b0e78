"""Readers and writers for snapshot tables, raw objects, stored tables and the shared scratch folder."""
