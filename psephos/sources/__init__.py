"""Sources and sinks: raw tables to bronze, stored pages, files, and table storage."""
