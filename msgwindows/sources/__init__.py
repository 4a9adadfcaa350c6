"""Sources: stored tables, the message envelope and the typed JSON source."""
