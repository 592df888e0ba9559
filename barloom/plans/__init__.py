"""Jobs that read stored tables and write their results, and the pipelines that orchestrate them."""
