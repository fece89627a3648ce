"""Logical plans: the models, checks, jobs and reports built from the raw layer."""
