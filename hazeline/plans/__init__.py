"""DataFrame transformations that implement each job and report."""
