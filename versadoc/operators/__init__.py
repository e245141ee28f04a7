"""DataFrame operators over document tables, relational rows and credit data."""
