"""DataFrame operators: curation, features, analytics, checks, statistics and the model."""
