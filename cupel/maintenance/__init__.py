"""Table maintenance: file layout, compaction and metadata for other engines."""
