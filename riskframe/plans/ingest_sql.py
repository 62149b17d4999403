"""DuckDB SQL equivalent of the raw file arrival check."""

RAW_ARRIVAL_CHECK_SQL = """
SELECT file_name, min(arrived_at)::DATE AS arrived_on,
    count(*) FILTER (record_no <> 0 AND record_text <> '') AS records,
    (sum(strlen(record_text)) + count(*))::BIGINT AS size_bytes,
    size_bytes / 1048576 AS size_mb, records > 0 AS has_data
FROM loan_csv GROUP BY file_name"""
