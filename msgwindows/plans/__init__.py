"""The two jobs as batch and streaming plans, and the named queries built on them."""
