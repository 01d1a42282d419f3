"""Batch jobs and reports built from sources and operators. Jobs that write output are named ``run_*``."""
