"""cohortflow: A/B experiment analytics for a subscription app, as Spark jobs.

From raw app, web and billing logs the jobs enrol people at first exposure, fold
billing events into subscription lifecycles, build 41 daily measures per cohort
date and variation, accumulate them, and z-test 15 ratio metrics against control,
for many experiments, clients and segments in one plan. A second group of jobs keeps
an encrypted chat message log and finds the messages a bot still has to answer.
"""

from cohortflow.settings import DEFAULTS, Settings

__all__ = ["Settings", "DEFAULTS"]
