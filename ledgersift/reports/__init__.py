"""Rankings, summaries and sketches for analysts."""
