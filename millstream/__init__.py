"""millstream: Spark jobs for factory-machine telemetry, production reports and price ticks.

Sub-packages:
  sources    -- reading and decoding the raw tables (bus messages, reports, versions, log files)
  functions  -- column expressions: time parsing and formatting, state rules, JSON layouts
  operators  -- reusable relational operators: ordered scans, as-of joins, tumbling windows, row patterns
  plans      -- the named jobs, each a function of (spark, data_dir) returning a DataFrame
  streaming  -- Structured Streaming versions of the jobs that run on live input
"""
