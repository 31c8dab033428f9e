"""Runnable plans: every query as a function of (spark, base_dir, **params)."""
