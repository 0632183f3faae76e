"""Logical plans: staging datasets, patient marts, reports, checks and load jobs."""
