"""Spark settings for the tests."""

SESSION_SETTINGS = {
    "spark.driver.memory": "4g",
    # The suite's many short queries run faster with the C2 JIT compiler disabled.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "4",
    # Use a time zone with DST to verify that results do not depend on the session time zone.
    "spark.sql.session.timeZone": "America/Los_Angeles",
}

# Make small tables execute like large ones, with multiple partitions and shuffle joins.
NO_COALESCE_OR_BROADCAST = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
