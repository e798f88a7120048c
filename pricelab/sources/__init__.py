"""Readers and writers at the edges: stored tables, landed responses and
sitemaps, catalog snapshot files and the old store's rows."""
