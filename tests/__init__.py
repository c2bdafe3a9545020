"""Tests for the dockcast library."""
