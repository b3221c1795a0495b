"""Whole jobs: the stored clean table, merges, exports, the audit log, the classifier and the report."""
