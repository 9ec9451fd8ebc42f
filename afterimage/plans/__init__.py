"""Restartable batch jobs that load and repair the lake, the warehouse and the flag history."""
