"""settlekit: post-trade data processing and reconciliation on Spark DataFrames.

Layers:

* ``settlekit.functions`` -- column expressions (amount and date parsing,
  identifier cleaning, business-day arithmetic, code maps).
* ``settlekit.operators`` -- reusable DataFrame operators (two-sided
  reconciliation, as-of lookups, fill-down, allocation, sinks).
* ``settlekit.sources`` -- table loading and report-file scanning.
* ``settlekit.plans`` -- the jobs: cash and valuation reconciliation,
  holdings consolidation, trade allocation and export files, report intake.
* ``settlekit.streaming`` -- incremental versions of the blotter, holdings
  and attachment flows on Structured Streaming.

Every job takes whole tables and keeps account, broker and date as columns,
so one run covers every fund, broker and day.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
