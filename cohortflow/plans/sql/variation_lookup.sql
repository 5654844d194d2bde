-- Variation of experiment 3056 on every app event that carries it.
SELECT unified_id, datetime, experiment_variations[list_position(experiment_ids, 3056::BIGINT)] AS variation
FROM app_events
WHERE list_position(experiment_ids, 3056::BIGINT) > 0
  AND experiment_variations[list_position(experiment_ids, 3056::BIGINT)] > 0
