"""DataFrame operators: numbering, batching, scoring, metrics and contact sheets."""
