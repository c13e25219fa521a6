"""Tests for the tillbook package."""
