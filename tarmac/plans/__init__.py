"""Analytics, one module per family; each exposes table functions and jobs."""
