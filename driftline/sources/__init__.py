"""Readers, writers and stored tables. Paths can be any URI that Spark can access."""
