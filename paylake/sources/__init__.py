"""Readers for the raw tables, the stored merchant collection and the JSON merchant feed."""
