"""Data sources and sinks: snapshots, exports, persisted tables and temporary storage."""
