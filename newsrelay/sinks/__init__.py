"""Writers: CSV dialects and versioned serving tables."""
