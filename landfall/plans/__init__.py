"""End-to-end batch pipelines for single-period, catch-up, backfill and multi-feed loads."""
