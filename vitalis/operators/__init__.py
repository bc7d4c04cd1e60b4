"""DataFrame -> DataFrame operators shared by the report jobs."""
