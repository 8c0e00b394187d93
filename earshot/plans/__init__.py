"""Predefined queries over a snapshot folder. Each is a function of ``(spark, folder)``.

Plans for jobs that write data use a trial run: the snapshot's stores are copied to scratch space
in the shared checkpoint folder, the real job runs there, and the plan returns what it wrote. The
snapshot itself is never modified.
"""
