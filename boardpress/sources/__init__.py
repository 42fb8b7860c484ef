"""Data sources and sinks: warehouse tables, folders of files and stored tables."""
