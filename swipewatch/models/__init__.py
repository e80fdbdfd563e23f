"""Fraud model preprocessing, training, persistence, registry and scoring."""
