"""Pipeline health monitoring, based on the audit log and load timestamps."""
