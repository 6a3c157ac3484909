"""DataFrame -> DataFrame operators shared by the ingestion jobs."""
