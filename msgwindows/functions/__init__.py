"""Column-level building blocks: text decoding, keys, windows, Avro schemas, JSON checks."""
