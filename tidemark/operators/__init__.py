"""DataFrame operators: key acceptance, change data capture, aggregates, edits and checks."""
