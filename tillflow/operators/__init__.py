"""DataFrame-to-DataFrame transformations. They don't depend on storage paths or write tables."""
