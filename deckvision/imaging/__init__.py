"""Per-image operations that run inside tasks: decoding in the JVM and resizing in NumPy."""
