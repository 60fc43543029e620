"""Plans for change data capture and the message log."""
