SELECT * FROM ${journey_progress}
