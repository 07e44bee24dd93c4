"""Chains of named steps: the step registry, chain runs and run-log analytics."""
