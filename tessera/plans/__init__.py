"""End-to-end jobs over a data folder: the retail ETL and questions, and the batch jobs."""
