"""Incremental maintenance of 15-minute bars and indicators as bar batches stream in."""
