"""Table readers, schemas and the snapshot store."""
