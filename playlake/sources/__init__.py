"""Sources and sinks: landing files, lake tables and workspaces."""
