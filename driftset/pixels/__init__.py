"""NumPy helpers that tasks apply to a whole Arrow batch of pictures at a time."""
