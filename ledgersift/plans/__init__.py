"""Jobs that write their results: the medallion pipeline, graph load, daily merges and historical snapshots."""
