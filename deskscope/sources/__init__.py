"""Input schemas, readers and the versioned output store."""
