"""DataFrame-to-DataFrame building blocks over a dict of shop tables."""
