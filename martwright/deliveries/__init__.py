"""Ingestion of individual files delivered by partners, each with its own header, layout and errors."""
