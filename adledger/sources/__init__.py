"""Data sources and sinks: input directories, warehouse tables and the reporting service."""
