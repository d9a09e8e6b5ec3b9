"""Scoring models: classifiers trained on investigators' labels, and unsupervised anomaly detection."""
