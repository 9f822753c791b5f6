"""Writers of tab-separated text reports and typed tables."""
