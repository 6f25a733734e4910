"""DataFrame operators: catalog resolution, history reads, writes and analytics."""
