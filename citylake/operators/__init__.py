"""DataFrame-to-DataFrame transformations.

Top-level modules are generic building blocks; subpackages contain the feed-specific operators.
"""
