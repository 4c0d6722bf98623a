"""Readers: raw tables, directory topics, the change feed and dimensions."""
