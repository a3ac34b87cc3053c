"""Data sources and sinks: files, the API feed, the data lake and the warehouse."""
