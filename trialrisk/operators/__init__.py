"""DataFrame operators: cleaning, page collection, grouped rates, history merges."""
