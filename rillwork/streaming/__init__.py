"""Streaming job execution: lifecycle, clocks and windowing."""
