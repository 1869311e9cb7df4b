"""``DataFrame -> DataFrame`` transformations; none collects data to the driver."""
