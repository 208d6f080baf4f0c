"""Sources: the raw topic tables, topic dump files and the simulator log."""
