"""Churn model preprocessing, training, scoring, evaluation and explainability."""
