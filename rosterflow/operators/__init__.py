"""DataFrame-to-DataFrame steps of the enrollment job."""
