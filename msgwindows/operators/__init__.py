"""DataFrame operators of the two jobs and of the monitoring reports."""
