"""End-to-end pipelines, from a CSV extract to published failure risk scores."""
