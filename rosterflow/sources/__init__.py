"""Sources and sinks: raw report tables, report text files, the reporting calendar, publishing."""
