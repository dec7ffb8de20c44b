"""Read-only reports. Each applies plans from :mod:`hazeline.plans` to the input tables in a data directory."""
