"""Change data capture: decoding change messages, applying them, and auditing the log."""
