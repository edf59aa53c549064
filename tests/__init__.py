"""Tests for the hourvane library."""
