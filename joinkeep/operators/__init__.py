"""DataFrame -> DataFrame building blocks of the change pipeline."""
