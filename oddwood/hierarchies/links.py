"""Column names and status values shared by all hierarchy jobs.

A node's `parent_id` references a `node_id` in the same pool. A root has a null `parent_id`, and a
leaf has no children. Siblings are ordered by `node_id`.
"""

POOL = "pool_id"
NODE = "node_id"
PARENT = "parent_id"

# A node's ancestor chain ends at a root, ends at a missing parent, or enters a cycle.
OK, ORPHAN, CYCLE = "ok", "orphan", "cycle"
