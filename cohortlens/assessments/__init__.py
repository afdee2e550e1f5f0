"""Assessment analytics: score distributions and item analysis."""
