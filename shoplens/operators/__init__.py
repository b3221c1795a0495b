"""DataFrame-to-DataFrame operators over event tables."""
