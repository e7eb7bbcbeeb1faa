"""Operators from event frames to result frames."""
