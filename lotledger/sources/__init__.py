"""Table sources and sinks: directories, the store, landed files and relational databases."""
