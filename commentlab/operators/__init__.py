"""DataFrame operators: corpus handling, vocabularies, features, metrics, blends."""
