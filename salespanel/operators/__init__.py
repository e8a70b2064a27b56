"""DataFrame -> DataFrame building blocks: file checks, file selection, unpivot,
growth, shares, cross-tabs, snapshot comparison, duplicate detection and run logs."""
