"""Cleaning steps that turn raw export rows into typed, scored and pseudonymised results."""
