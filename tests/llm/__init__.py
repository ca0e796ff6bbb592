"""Tests for the corpus operators. All texts, numbers and addresses in them are synthetic."""
