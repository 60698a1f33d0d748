"""Read-only data quality checks and audits for uploads, the stage and the fact table."""
