"""Reusable, domain-agnostic DataFrame operators. All of them tolerate skewed keys."""
