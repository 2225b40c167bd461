"""Measure job cost using Spark task metrics."""

import re


def count_rows_read(spark, log_dir, action):
    """Run ``action`` and count the rows its tasks read, using an event log in ``log_dir``."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir.mkdir()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "test", jvm.scala.Option.empty(), log_uri, conf, context.hadoopConfiguration()
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    event_log = "".join(file.read_text() for file in log_dir.rglob("events_*"))
    return sum(map(int, re.findall(r'"Records Read":(\d+)', event_log)))
