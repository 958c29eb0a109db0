"""DataFrame transformations: pipeline steps for each layer and skew-resistant building blocks."""
