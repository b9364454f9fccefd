"""Stateless column expressions. They trigger no actions, so they also work in streaming queries."""
