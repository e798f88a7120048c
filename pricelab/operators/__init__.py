"""DataFrame-to-DataFrame operators over the catalog and price tables."""
