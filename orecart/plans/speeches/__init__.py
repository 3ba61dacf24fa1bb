"""Speech archives: extraction, word associations and word trends."""
