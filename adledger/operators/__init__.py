"""DataFrame -> DataFrame building blocks of the billing jobs."""
