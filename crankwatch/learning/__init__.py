"""Jobs that fit, store and apply statistical models."""
