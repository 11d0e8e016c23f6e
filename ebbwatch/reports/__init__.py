"""Reports on data quality, retention, features and scores, written as DataFrame transformations."""
