"""Models that are trained on events, saved, and applied to later events."""
