"""Sources and sinks: registry extracts, zip archives, the paged contract feed, tables."""
