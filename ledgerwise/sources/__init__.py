"""Declared input schemas, schema-checked readers and the versioned table sink."""
