"""DataFrame-to-DataFrame building blocks of the marketplace analytics."""
