"""End-to-end pipelines that orchestrate the lake, data quality and warehouse jobs."""
