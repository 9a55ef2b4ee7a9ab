"""Festival open-data ETL and analytics as composable Spark DataFrame jobs."""
