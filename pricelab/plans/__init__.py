"""Multi-step jobs that read and write tables: loading a collection run,
refreshing volatility, the scheduled collection and the sitemap load."""
