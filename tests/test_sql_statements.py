"""Jobs compared with independent SQL statements of their results (DuckDB), on regular and odd tables."""

from __future__ import annotations

import pytest

from settlekit.plans import (
    calendars,
    cash,
    cash_sql,
    exports,
    financing,
    financing_sql,
    futures,
    holdings,
    holdings_sql,
    intake,
    intake_sql,
    securities,
    securities_sql,
    streams_sql,
    tickets,
    trades,
    trades_sql,
    valuation,
    valuation_sql,
)
from settlekit.streaming import attachments, blotter
from tests.sql_check import assert_same

CASES = [
    (securities.security_aliases, securities_sql.SECURITY_ALIASES_SQL),
    (securities.traded_ticker_map, securities_sql.TRADED_TICKER_MAP_SQL),
    (securities.normalize_admin_rics, securities_sql.NORMALIZE_ADMIN_RICS_SQL),
    (securities.publish_security_master, securities_sql.PUBLISH_SECURITY_MASTER_SQL),
    (securities.fx_rates_long, securities_sql.FX_RATES_LONG_SQL),
    (securities.asof_fx_rates, securities_sql.ASOF_FX_RATES_SQL),
    (securities.security_master_asof, securities_sql.SECURITY_MASTER_ASOF_SQL),
    (calendars.business_calendar, securities_sql.BUSINESS_CALENDAR_SQL),
    (trades.complete_sedols, securities_sql.COMPLETE_SEDOLS_SQL),
    (trades.normalize_tickers, securities_sql.NORMALIZE_TICKERS_SQL),
    (trades.trading_date, securities_sql.TRADING_DATE_SQL),
    (trades.archive_eod_snapshots, securities_sql.ARCHIVE_EOD_SNAPSHOTS_SQL),
    (trades.snapshot_at_cutoff, securities_sql.SNAPSHOT_AT_CUTOFF_SQL),
    (trades.decode_routing_notes, securities_sql.DECODE_ROUTING_NOTES_SQL),
    (trades.explode_allocations, securities_sql.EXPLODE_ALLOCATIONS_SQL),
    (trades.broker_fill_rates, securities_sql.BROKER_FILL_RATES_SQL),
    (holdings.validate_position_lines, holdings_sql.VALIDATE_POSITION_LINES_SQL),
    (holdings.fill_down_accounts, holdings_sql.FILL_DOWN_ACCOUNTS_SQL),
    (holdings.sign_quantities, holdings_sql.SIGN_QUANTITIES_SQL),
    (holdings.normalize_rates, holdings_sql.NORMALIZE_RATES_SQL),
    (holdings.flag_expiring_swaps, holdings_sql.FLAG_EXPIRING_SWAPS_SQL),
    (holdings.weighted_financing, holdings_sql.WEIGHTED_FINANCING_SQL),
    (holdings.mean_short_spread, holdings_sql.MEAN_SHORT_SPREAD_SQL),
    (securities.clean_identifiers, holdings_sql.CLEAN_IDENTIFIERS_SQL),
    (securities.resolve_parent_security, holdings_sql.RESOLVE_PARENT_SECURITY_SQL),
    (securities.complete_identifiers, holdings_sql.COMPLETE_IDENTIFIERS_SQL),
    (valuation.swap_valuation, valuation_sql.SWAP_VALUATION_SQL),
    (valuation.physical_valuation, valuation_sql.PHYSICAL_VALUATION_SQL),
    (valuation.swap_position_mtm, valuation_sql.SWAP_POSITION_MTM_SQL),
    (valuation.holdings_concentration, valuation_sql.HOLDINGS_CONCENTRATION_SQL),
    (valuation.dividend_accrual_report, valuation_sql.DIVIDEND_ACCRUAL_REPORT_SQL),
    (valuation.reconcile_swap_valuations, valuation_sql.RECONCILE_SWAP_VALUATIONS_SQL),
    (valuation.reconcile_physical_valuations, valuation_sql.RECONCILE_PHYSICAL_VALUATIONS_SQL),
    (valuation.reconcile_nav_swaps, valuation_sql.RECONCILE_NAV_SWAPS_SQL),
    (intake.filter_attachments, intake_sql.FILTER_ATTACHMENTS_SQL),
    (intake.match_mail_rules, intake_sql.MATCH_MAIL_RULES_SQL),
    (intake.name_attachments, intake_sql.NAME_ATTACHMENTS_SQL),
    (intake.land_report_attachments, intake_sql.LAND_REPORT_ATTACHMENTS_SQL),
    (intake.latest_file_version, intake_sql.LATEST_FILE_VERSION_SQL),
    (intake.latest_report_file, intake_sql.LATEST_REPORT_FILE_SQL),
    (intake.carry_forward_empty_report, intake_sql.CARRY_FORWARD_EMPTY_REPORT_SQL),
    (trades.enrich_orders, trades_sql.ENRICH_ORDERS_SQL),
    (trades.allocate_order_sizes, trades_sql.ALLOCATE_ORDER_SIZES_SQL),
    (trades.allocate_fills, trades_sql.ALLOCATE_FILLS_SQL),
    (trades.allocate_trades, trades_sql.ALLOCATE_TRADES_SQL),
    (trades.trade_costs, trades_sql.TRADE_COSTS_SQL),
    (trades.unique_order_numbers, trades_sql.UNIQUE_ORDER_NUMBERS_SQL),
    (trades.unallocated_trades, trades_sql.UNALLOCATED_TRADES_SQL),
    (trades.daily_trade_summary, trades_sql.DAILY_TRADE_SUMMARY_SQL),
    (exports.export_intraday_fills, trades_sql.EXPORT_INTRADAY_FILLS_SQL),
    (exports.export_order_load, trades_sql.EXPORT_ORDER_LOAD_SQL),
    (calendars.settlement_dates, trades_sql.SETTLEMENT_DATES_SQL),
    (calendars.settlement_dates_landing, trades_sql.SETTLEMENT_DATES_LANDING_SQL),
    (holdings.consolidate_holdings, holdings_sql.CONSOLIDATE_HOLDINGS_SQL),
    (holdings.financing_rate_history, holdings_sql.FINANCING_RATE_HISTORY_SQL),
    (cash.snapshot_with_retention, streams_sql.SNAPSHOT_WITH_RETENTION_SQL),
    (blotter.blotter_state_stream, streams_sql.BLOTTER_STATE_STREAM_SQL),
    (attachments.attachment_landing_stream, streams_sql.ATTACHMENT_LANDING_STREAM_SQL),
    (cash.cash_break_report, cash_sql.CASH_BREAK_REPORT_SQL),
    (holdings.reconcile_positions, holdings_sql.RECONCILE_POSITIONS_SQL),
    (financing.check_financing_rates, financing_sql.CHECK_FINANCING_RATES_SQL),
    (financing.cheapest_financing, financing_sql.CHEAPEST_FINANCING_SQL),
    (tickets.normalize_tickets, financing_sql.NORMALIZE_TICKETS_SQL),
    (tickets.double_bookings, financing_sql.DOUBLE_BOOKINGS_SQL),
    (futures.futures_contract_master, financing_sql.FUTURES_CONTRACT_MASTER_SQL),
    (securities.ticker_history, financing_sql.TICKER_HISTORY_SQL),
    (cash.explain_unwind_breaks, financing_sql.EXPLAIN_UNWIND_BREAKS_SQL),
    (cash.total_lines_of_dividend_days, financing_sql.TOTAL_LINES_OF_DIVIDEND_DAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), sql, base)
