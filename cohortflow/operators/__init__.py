"""Operators: DataFrame-to-DataFrame steps of the experiment and message jobs."""
