"""DataFrame-to-DataFrame operators: decoding, views, metrics, ordering."""
