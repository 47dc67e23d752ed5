"""ferrysync: table synchronization jobs on Spark.

A job reads a table or free query, filters it, maps its columns onto a
target, conforms and checks the rows against the target's constraints, and
loads them by append, replace or update, with optional pre- and post-load
statements, an error limit and count reconciliation.
"""

from .session import build_session, checkpoint_root, new_work_dir

__all__ = ["build_session", "checkpoint_root", "new_work_dir"]
