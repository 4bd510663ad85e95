"""Format conversations for training, with compiled templates and loss masks."""
