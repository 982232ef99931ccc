"""Restartable warehouse batch jobs, intended to be called by a scheduler."""
