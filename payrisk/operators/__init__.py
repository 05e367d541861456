"""DataFrame -> DataFrame building blocks of the detection workflow."""
