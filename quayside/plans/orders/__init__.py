"""Order pipelines: raw branch file ingestion, staging, warehouse loads and sales analytics."""
