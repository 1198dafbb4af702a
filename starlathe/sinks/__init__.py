"""Output sinks: warehouse tables and plain data lake directories."""
