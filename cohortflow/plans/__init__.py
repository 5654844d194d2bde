"""Plans: scopes compiled for one run, the experiment pipeline and the runnable jobs."""
