"""End-to-end plans: comparisons, timelines and ready-made jobs."""
