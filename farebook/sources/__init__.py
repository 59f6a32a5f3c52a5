"""Data sources and sinks: input tables, landing directories, warehouse tables, scratch space."""
