"""The shop's runnable jobs."""
