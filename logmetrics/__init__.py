"""Spark-native web access-log analytics: parse and clean combined-format logs into a
date-partitioned request table, and report the busiest clients, devices and paths per
day and per trailing window, with the checks and incremental jobs that keep the
stored tables current."""
