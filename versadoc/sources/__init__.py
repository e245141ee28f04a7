"""Readers: document tables, relational tables over JDBC, and raw JSON feeds."""
