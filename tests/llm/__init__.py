"""Tests that compare each training-data operator with a simple reference implementation."""
