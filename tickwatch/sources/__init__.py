"""Sources and sinks: tables, topic folders, landed frame files and archives."""
