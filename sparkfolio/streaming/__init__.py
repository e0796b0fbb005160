"""Structured Streaming jobs that keep analyses current as source files arrive."""

from sparkfolio.streaming.runner import file_stream, run_until_caught_up, stream_home

__all__ = ["file_stream", "run_until_caught_up", "stream_home"]
