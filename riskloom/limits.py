"""Size limits for tasks, broadcasts and summaries.

These thresholds select execution strategies and never change an exact result. They are read when
a plan is built, so an application can tune them for its executors before calling a job.
"""

# Maximum rows a task may sort, scan or hold as a single group before the work is split.
TASK_ROWS = 100_000

# Maximum number of hot keys that get skew handling. Any other key has at most TASK_ROWS rows or
# 1 / MAX_HOT_KEYS of the table, whichever is larger.
MAX_HOT_KEYS = 10_000

# Maximum number of tasks for a single key, sort or nearest-neighbour search.
MAX_TASKS = 10_000

# Largest k for which top-k collects k rows from every task; larger selections use counting.
TOP_ROWS = 5_000

# Maximum size at which a lookup table is broadcast instead of shuffled.
BROADCAST_BYTES = 128 * 2**20

# Maximum rows and bytes in a summary (per-feature statistics, a vocabulary, a model's nodes).
SUMMARY_ROWS = 500_000
SUMMARY_BYTES = 128 * 2**20
