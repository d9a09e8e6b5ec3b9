"""Data quality checks for database constraints that files don't enforce, and an audit trail for rejected rows."""
