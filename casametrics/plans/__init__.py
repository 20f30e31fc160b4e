"""Derivation chain, runnable jobs and the restartable monthly refresh."""
