"""Restartable batch jobs that read and publish warehouse tables."""
