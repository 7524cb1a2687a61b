"""Every named job, for running jobs by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradeflow.plans import feed, files, reconcile, records, statements, streams, updates

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job that takes (spark, data folder), by name."""
    return {
        "account_positions": statements.account_positions,
        "client_daily_counts": feed.client_daily_counts,
        "client_daily_counts_on_time": feed.client_daily_counts_on_time,
        "client_daily_counts_records": records.client_daily_counts_records,
        "client_daily_counts_with_grace": feed.client_daily_counts_with_grace,
        "client_fee_statement": statements.client_fee_statement,
        "client_information": feed.client_information,
        "client_key": feed.client_key,
        "client_product_key": feed.client_product_key,
        "client_product_totals": feed.client_product_totals,
        "client_product_totals_corrected": feed.client_product_totals_corrected,
        "client_product_totals_from_files": files.client_product_totals_from_files,
        "client_product_totals_records": records.client_product_totals_records,
        "compact_total_updates": updates.compact_total_updates,
        "corrected_parser_impact": statements.corrected_parser_impact,
        "counts_changelog": feed.counts_changelog,
        "counts_changelog_records": records.counts_changelog_records,
        "counts_snapshot": updates.counts_snapshot,
        "drop_late_records": feed.drop_late_records,
        "expiration_date_corrected": feed.expiration_date_corrected,
        "expiration_date_text": feed.expiration_date_text,
        "feed_totals_csv_report": feed.feed_totals_csv_report,
        "feed_totals_json": feed.feed_totals_json,
        "hourly_report_changes": updates.hourly_report_changes,
        "import_files_by_name": files.import_files_by_name,
        "key_by_external_number": feed.key_by_external_number,
        "late_messages_per_day": feed.late_messages_per_day,
        "line_validity": feed.line_validity,
        "merge_count_updates": streams.merge_count_updates,
        "merge_total_updates": streams.merge_total_updates,
        "net_quantity": feed.net_quantity,
        "net_quantity_corrected": feed.net_quantity_corrected,
        "observe_updates": streams.observe_updates,
        "parse_transactions": feed.parse_transactions,
        "parse_transactions_corrected": feed.parse_transactions_corrected,
        "position_limit_alerts": streams.position_limit_alerts,
        "product_information": feed.product_information,
        "product_information_corrected": feed.product_information_corrected,
        "publish_count_updates": streams.publish_count_updates,
        "publish_record_messages": feed.publish_record_messages,
        "publish_total_updates": streams.publish_total_updates,
        "quarantine_bad_lines": feed.quarantine_bad_lines,
        "read_feed_lines": files.read_feed_lines,
        "read_topic_feed": feed.read_topic_feed,
        "reconcile_daily_counts": reconcile.reconcile_daily_counts,
        "reconcile_totals": reconcile.reconcile_totals,
        "recover_rejected_lines": statements.recover_rejected_lines,
        "redelivered_lines": feed.redelivered_lines,
        "redelivery_impact": feed.redelivery_impact,
        "reject_summary_by_reason": feed.reject_summary_by_reason,
        "reject_summary_per_file": files.reject_summary_per_file,
        "require_valid_lines": feed.require_valid_lines,
        "split_fixed_width": feed.split_fixed_width,
        "stream_client_daily_counts": streams.stream_client_daily_counts,
        "stream_client_product_totals": streams.stream_client_product_totals,
        "stream_counts_from_records": streams.stream_counts_from_records,
        "stream_quarantine": streams.stream_quarantine,
        "stream_records_append": streams.stream_records_append,
        "stream_totals_from_records": streams.stream_totals_from_records,
        "text_files_to_records": files.text_files_to_records,
        "topic_feed_to_records": streams.topic_feed_to_records,
        "totals_as_of": updates.totals_as_of,
        "totals_changelog": feed.totals_changelog,
        "totals_changelog_records": records.totals_changelog_records,
        "totals_csv_report": updates.totals_csv_report,
        "totals_json": records.totals_json,
        "totals_json_snapshot": updates.totals_json_snapshot,
        "totals_snapshot": updates.totals_snapshot,
        "totals_snapshot_incremental": updates.totals_snapshot_incremental,
        "trade_stream_all_outputs": streams.trade_stream_all_outputs,
        "typed_fields": feed.typed_fields,
        "write_csv_report": records.write_csv_report,
        "write_records_avro": feed.write_records_avro,
    }
