"""Entry points for the scheduled jobs that read and write warehouse tables."""
