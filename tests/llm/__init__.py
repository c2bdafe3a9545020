"""Tests for the corpus operators. All test documents are synthetic."""
