"""Data sources: landing files, topics, external databases and exported datasets."""
