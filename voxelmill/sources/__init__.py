"""Readers and validators for all supported volume input formats."""
