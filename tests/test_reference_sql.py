"""Each query against its reference SQL, run on DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tallyline.plans import geo, ingest, keyed, ledger, streams, text, visits

from .helpers import assert_same, duck

CASES = [
    ("visit_parse", visits.visit_parse, visits.VISIT_PARSE_SQL),
    ("visit_rejects", visits.visit_rejects, visits.VISIT_REJECTS_SQL),
    ("url_host", visits.url_hosts, visits.URL_HOST_SQL),
    ("ip_to_long", visits.ip_numbers, visits.IP_TO_LONG_SQL),
    ("ip_geolocate", visits.ip_geolocate, visits.IP_GEOLOCATE_SQL),
    ("ip_geolocate_fallback", visits.ip_geolocate_fallback,
     visits.IP_GEOLOCATE_FALLBACK_SQL),
    ("visits_total", visits.visits_total, visits.VISITS_TOTAL_SQL),
    ("visits_by_host", visits.visits_by_host, visits.VISITS_BY_HOST_SQL),
    ("visits_by_host_day", visits.visits_by_host_day, visits.VISITS_BY_HOST_DAY_SQL),
    ("visits_by_province", visits.visits_by_province, visits.VISITS_BY_PROVINCE_SQL),
    ("visits_by_province_day", visits.visits_by_province_day,
     visits.VISITS_BY_PROVINCE_DAY_SQL),
    ("visits_by_country", visits.visits_by_country, visits.VISITS_BY_COUNTRY_SQL),
    ("visit_statistics", visits.visit_statistics, visits.VISIT_STATISTICS_SQL),
    ("visit_statistics_deduplicated", visits.visit_statistics_deduplicated,
     visits.VISIT_STATISTICS_DEDUPLICATED_SQL),
    ("host_key_counters", visits.host_key_counters, visits.HOST_KEY_COUNTERS_SQL),
    ("statistics_lookup", visits.statistics_lookup, visits.STATISTICS_LOOKUP_SQL),
    ("counter_merge", visits.counter_merge, visits.COUNTER_MERGE_SQL),
    ("distinct_visitors_by_host_day", visits.distinct_visitors_by_host_day,
     visits.DISTINCT_VISITORS_BY_HOST_DAY_SQL),
    ("visit_quality_by_day", visits.visit_quality_by_day,
     visits.VISIT_QUALITY_BY_DAY_SQL),
    ("visit_log", visits.visit_log, visits.VISIT_LOG_SQL),
    ("province_visit_trend", visits.province_visit_trend,
     visits.PROVINCE_VISIT_TREND_SQL),
    ("visit_sessions", visits.visit_sessions, visits.VISIT_SESSIONS_SQL),
    ("host_return_visitors", visits.host_return_visitors,
     visits.HOST_RETURN_VISITORS_SQL),
    ("province_top_hosts", visits.province_top_hosts, visits.PROVINCE_TOP_HOSTS_SQL),
    ("visit_cube", visits.visit_cube, visits.VISIT_CUBE_SQL),
    ("ip_peak_hour", visits.ip_peak_hour, visits.IP_PEAK_HOUR_SQL),
    ("visitor_profiles", visits.visitor_profiles, visits.VISITOR_PROFILES_SQL),
    ("host_transitions", visits.host_transitions, visits.HOST_TRANSITIONS_SQL),
    ("page_report", visits.page_report, visits.PAGE_REPORT_SQL),
    ("visit_log_compaction", visits.visit_log_compaction, visits.VISIT_LOG_COMPACTION_SQL),
    ("province_recount", visits.province_recount, visits.PROVINCE_RECOUNT_SQL),
    ("items_bought_together", ledger.items_bought_together, ledger.ITEMS_BOUGHT_TOGETHER_SQL),
    ("statement_balance_gaps", ledger.statement_balance_gaps, ledger.STATEMENT_BALANCE_GAPS_SQL),
    ("shop_daily_trade", ledger.shop_daily_trade, ledger.SHOP_DAILY_TRADE_SQL),
    ("stream_counter_handover", streams.stream_counter_handover,
     streams.STREAM_COUNTER_HANDOVER_SQL),
    ("ledger_strict_load", ledger.ledger_strict_load, ledger.LEDGER_STRICT_LOAD_SQL),
    ("buyer_cohorts", ledger.buyer_cohorts, ledger.BUYER_COHORTS_SQL),
    ("ip_ranges", geo.ip_ranges, geo.IP_RANGES_SQL),
    ("ip_location_parts", geo.ip_location_parts, geo.IP_LOCATION_PARTS_SQL),
    ("ip_database_import", geo.ip_database_import, geo.IP_DATABASE_IMPORT_SQL),
    ("ip_range_coalesce", geo.ip_range_coalesce, geo.IP_RANGE_COALESCE_SQL),
    ("geolocation_release_diff", geo.geolocation_release_diff,
     geo.GEOLOCATION_RELEASE_DIFF_SQL),
    ("ledger_valid_rows", ledger.ledger_valid_rows, ledger.LEDGER_VALID_ROWS_SQL),
    ("ledger_date_keys", ledger.ledger_date_keys, ledger.LEDGER_DATE_KEYS_SQL),
    ("ledger_finance", ledger.ledger_finance, ledger.LEDGER_FINANCE_SQL),
    ("ledger_rejects", ledger.ledger_rejects, ledger.LEDGER_REJECTS_SQL),
    ("ledger_trades", ledger.ledger_trades, ledger.LEDGER_TRADES_SQL),
    ("trade_amount_monthly", ledger.trade_amount_monthly,
     ledger.TRADE_AMOUNT_MONTHLY_SQL),
    ("trade_amount_sql", ledger.trade_amount_sql, ledger.TRADE_AMOUNT_MONTHLY_SQL),
    ("ledger_orc_roundtrip", ledger.ledger_orc_roundtrip, ledger.LEDGER_FINANCE_SQL),
    ("ledger_job", ledger.ledger_job, ledger.TRADE_AMOUNT_MONTHLY_SQL),
    ("category_monthly_totals", ledger.category_monthly_totals,
     ledger.CATEGORY_MONTHLY_TOTALS_SQL),
    ("account_monthly_balance", ledger.account_monthly_balance,
     ledger.ACCOUNT_MONTHLY_BALANCE_SQL),
    ("refund_ratio_by_account", ledger.refund_ratio_by_account,
     ledger.REFUND_RATIO_BY_ACCOUNT_SQL),
    ("top_accounts_by_month", ledger.top_accounts_by_month,
     ledger.TOP_ACCOUNTS_BY_MONTH_SQL),
    ("unmatched_statement_accounts", ledger.unmatched_statement_accounts,
     ledger.UNMATCHED_STATEMENT_ACCOUNTS_SQL),
    ("statement_file_report", ledger.statement_file_report,
     ledger.STATEMENT_FILE_REPORT_SQL),
    ("ledger_dedup_statements", ledger.ledger_dedup_statements,
     ledger.LEDGER_DEDUP_STATEMENTS_SQL),
    ("trade_amount_by_shop", ledger.trade_amount_by_shop,
     ledger.TRADE_AMOUNT_BY_SHOP_SQL),
    ("trade_amount_monthly_incremental", ledger.trade_amount_monthly_incremental,
     ledger.TRADE_AMOUNT_MONTHLY_INCREMENTAL_SQL),
    ("word_count", text.word_count, text.WORD_COUNT_SQL),
    ("word_count_filtered", text.word_count_filtered, text.WORD_COUNT_FILTERED_SQL),
    ("word_count_sorted", text.word_count_sorted, text.WORD_COUNT_SORTED_SQL),
    ("word_count_export", text.word_count_export, text.WORD_COUNT_EXPORT_SQL),
    ("word_count_job", text.word_count_job, text.WORD_COUNT_JOB_SQL),
    ("cell_put", keyed.cell_put, keyed.CELL_PUT_SQL),
    ("cell_scan", keyed.cell_scan, keyed.CELL_SCAN_SQL),
    ("cell_get", keyed.cell_get, keyed.CELL_GET_SQL),
    ("hash_field_lookup", keyed.hash_field_lookup, keyed.HASH_FIELD_LOOKUP_SQL),
    ("jdbc_import", ingest.jdbc_import, ingest.JDBC_IMPORT_SQL),
    ("jdbc_import_where", ingest.jdbc_import_where, ingest.JDBC_IMPORT_WHERE_SQL),
    ("jdbc_incremental", ingest.jdbc_incremental, ingest.JDBC_INCREMENTAL_SQL),
    ("topic_roundtrip", ingest.topic_roundtrip, ingest.TOPIC_ROUNDTRIP_SQL),
    ("stream_source", streams.stream_source, streams.STREAM_SOURCE_SQL),
    ("stream_rejects", streams.stream_rejects, streams.STREAM_REJECTS_SQL),
    ("stream_visit_statistics", streams.stream_visit_statistics,
     streams.STREAM_VISIT_STATISTICS_SQL),
    ("stream_counter_sink", streams.stream_counter_sink,
     streams.STREAM_VISIT_STATISTICS_SQL),
    ("stream_restart", streams.stream_restart, streams.STREAM_VISIT_STATISTICS_SQL),
    ("stream_daily_counts", streams.stream_daily_counts,
     streams.STREAM_DAILY_COUNTS_SQL),
    ("stream_geo_refresh", streams.stream_geo_refresh, streams.STREAM_GEO_REFRESH_SQL),
    ("stream_dedup_messages", streams.stream_dedup_messages,
     streams.STREAM_DEDUP_MESSAGES_SQL),
    ("visit_analytics_job", streams.visit_analytics_job,
     streams.STREAM_VISIT_STATISTICS_SQL),
]


@pytest.fixture(scope="module")
def tiny_duck(tiny):
    return duck(tiny)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, tiny, tiny_duck, name, query, sql):
    assert_same(query(spark, tiny).collect(), tiny_duck.sql(sql).fetchall())


@pytest.mark.parametrize("name,query,sql", [
    c for c in CASES if c[0] in ("visit_statistics", "ledger_finance", "word_count",
                                 "cell_put", "visit_quality_by_day")])
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, name, query, sql):
    odd = f"{data_root}/odd"
    assert_same(query(spark, odd).collect(), duck(odd).sql(sql).fetchall())
