"""Dataset schemas, file storage readers and output directory management."""
