"""Registered jobs: functions of (spark, base_dir) that read the stored tables
and return a report, each with reference SQL where the result can be stated
in plain SQL."""
