"""Test data builders and simple reference implementations for verifying the jobs."""
