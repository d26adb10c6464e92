"""Text and vector operators that prepare a corpus for training language models."""
