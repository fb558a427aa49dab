"""DataFrame-to-DataFrame operators for long statistical tables."""
