"""Output sinks: stored tables, workbooks and ZIP archives."""
