"""DataFrame-to-DataFrame operators of the reports."""
