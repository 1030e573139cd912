"""Utilities for scalable query plans: checkpointing, size checks and range segmentation."""
