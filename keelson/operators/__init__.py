"""Keyed-table operators: snapshots, changelogs, scans from a start position, changelog
application, feed validation, table differences and write audits."""
