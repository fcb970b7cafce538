"""DataFrame-to-DataFrame operators for incident analytics."""
