"""Multi-step pipelines intended to be run by a scheduler: the scoring run and the daily refresh."""
