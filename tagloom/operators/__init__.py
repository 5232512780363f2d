"""DataFrame transformations that require neither a model nor Python workers."""
