"""End-to-end jobs: each reads a folder of tables, runs operators and returns or writes the result."""
