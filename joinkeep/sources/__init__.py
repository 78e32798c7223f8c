"""Reading inputs, stored tables, change feeds and catalog names."""

from joinkeep.sources.inputs import read_input, read_declared, distinct_rows

__all__ = ["read_input", "read_declared", "distinct_rows"]
