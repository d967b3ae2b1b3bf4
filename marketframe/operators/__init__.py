"""DataFrame -> DataFrame operators of the batch and tick jobs."""
