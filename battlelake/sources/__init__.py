"""Sources: staged tables, JSON battle-log files and tables of raw log lines."""
