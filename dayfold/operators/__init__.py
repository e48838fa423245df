"""DataFrame -> DataFrame building blocks of the daily and hourly jobs."""
