"""Train a binary random forest classifier at scale: bin features once, then count rows per bin."""
