"""Tests that run named queries on small synthetic tables and compare against hand-computed results."""
