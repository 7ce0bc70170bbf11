"""Output sinks: folders, file exports and warehouse tables."""
