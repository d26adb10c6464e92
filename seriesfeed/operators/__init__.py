"""DataFrame-to-DataFrame building blocks of the hourly metric feed."""
