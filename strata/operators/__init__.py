"""DataFrame operators: stored-table sinks, merges and keyed selections."""
