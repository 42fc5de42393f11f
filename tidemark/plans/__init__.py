"""Models, reports, diagnostics and runnable jobs."""
