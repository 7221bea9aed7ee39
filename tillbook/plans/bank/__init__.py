"""The bank's runnable jobs."""
