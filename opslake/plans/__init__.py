"""Maintenance plans: multi-step jobs that load, reorganize, back up, restore and copy tables.

Each plan writes new versions and publishes them only once they are complete, so it is safe to
interrupt and rerun. `opslake.plans.jobs` binds the plans to a data directory.
"""
