"""Orders with customer details: outlier-free summaries, distributions, significance tests and amount regression."""
