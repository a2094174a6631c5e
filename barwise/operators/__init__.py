"""DataFrame -> DataFrame operators over bar panels (many assets at once)."""
