"""Fixtures shared by the test suite (see support.py)."""

from support import data_dirs, scratch_dir, spark

__all__ = ["data_dirs", "scratch_dir", "spark"]
