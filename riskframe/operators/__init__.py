"""DataFrame-to-DataFrame steps over account records and feed lines."""
