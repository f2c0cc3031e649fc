"""Scheduled jobs. Each updates warehouse tables and is safe to rerun after a failure."""
