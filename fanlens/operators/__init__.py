"""DataFrame-to-DataFrame building blocks of the audience jobs."""
