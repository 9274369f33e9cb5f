"""Output tables with atomic updates, so an interrupted job never exposes a partial write."""
