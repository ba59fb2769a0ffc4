"""Restartable batch jobs that read files and publish tables."""
