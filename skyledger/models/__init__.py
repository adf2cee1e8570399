"""Models trained on the message table."""
