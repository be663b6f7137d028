"""DataFrame-to-DataFrame building blocks of the detection jobs."""
