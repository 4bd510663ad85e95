"""DataFrame building blocks: periods, additive metrics, skew-safe joins and HTML assembly."""
