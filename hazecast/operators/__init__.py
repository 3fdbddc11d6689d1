"""DataFrame transformations. Missing numeric values are expected to be null, as returned by the readers."""
