"""Data sources and sinks: input tables, stored results, exports and temporary storage."""
