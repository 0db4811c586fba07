"""Column expressions: functions from columns to a column that run inside the JVM."""
