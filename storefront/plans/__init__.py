"""Jobs: functions of (spark, base folder) that read the raw layer and return a result."""
