"""Readers for captured topic feeds, text-line directories, Kafka topics and
property-declared tables."""
