"""Data sources and sinks: input tables, the warehouse and the shared scratch directory."""
