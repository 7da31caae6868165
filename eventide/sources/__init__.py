"""Readers and writers for the message logs the engine consumes and produces."""
