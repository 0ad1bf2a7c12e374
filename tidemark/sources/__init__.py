"""Sources and sinks: input tables, the raw page store, the state store and manifests."""
