"""Sources: stored tables, change-log streams, dimension reads and message topics."""
