"""Storage layer: table definitions, the store, raw feeds and streams."""
