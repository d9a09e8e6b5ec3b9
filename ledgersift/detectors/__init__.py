"""Rule-based detectors for known patterns of financial crime, and the alert list that combines them."""
