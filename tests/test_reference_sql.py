"""Queries that SQL can state exactly, compared with that SQL run in DuckDB over the same tables."""

import duckdb
import pytest
from compare import assert_same_rows

from millstream.plans import areas, logs, reports, telemetry, ticks

TABLES = ["product_reports", "scrap_reports", "machine_versions", "operator_scans", "log_lines", "log_files",
          "price_ticks", "bus_messages"]

CASES = {
    "report_dedup": (reports.report_dedup, reports.REPORT_DEDUP_SQL),
    "report_fanout": (reports.report_fanout, reports.REPORT_FANOUT_SQL),
    "parts_total": (reports.parts_total, reports.PARTS_TOTAL_SQL),
    "parts_running_total": (reports.parts_running_total, reports.PARTS_RUNNING_TOTAL_SQL),
    "good_scrap_cogroup": (reports.good_scrap_cogroup, reports.GOOD_SCRAP_COGROUP_SQL),
    "output_tumble_sum": (reports.output_tumble_sum, reports.OUTPUT_TUMBLE_SUM_SQL),
    "union_window_job": (reports.union_window_job, reports.UNION_WINDOW_SQL),
    "report_scan_window_join": (reports.report_scan_window_join, reports.REPORT_SCAN_WINDOW_JOIN_SQL),
    "output_changelog": (reports.output_changelog, reports.OUTPUT_CHANGELOG_SQL),
    "report_arrival_delay": (reports.report_arrival_delay, reports.REPORT_ARRIVAL_DELAY_SQL),
    "unknown_machine_reports": (reports.unknown_machine_reports, reports.UNKNOWN_MACHINE_REPORTS_SQL),
    "report_validation": (reports.report_validation, reports.REPORT_VALIDATION_SQL),
    "version_time_parse": (areas.version_time_parse, areas.VERSION_TIME_PARSE_SQL),
    "area_current": (areas.area_current, areas.AREA_CURRENT_SQL),
    "area_history": (areas.area_history, areas.AREA_HISTORY_SQL),
    "report_area_asof": (areas.report_area_asof, areas.REPORT_AREA_ASOF_SQL),
    "area_daily_output_local": (areas.area_daily_output_local, areas.AREA_DAILY_OUTPUT_LOCAL_SQL),
    "area_output_arrival_time": (areas.area_output_arrival_time, areas.AREA_OUTPUT_ARRIVAL_TIME_SQL),
    "scrap_reason_by_area": (areas.scrap_reason_by_area, areas.SCRAP_REASON_BY_AREA_SQL),
    "version_conflicts": (areas.version_conflicts, areas.VERSION_CONFLICTS_SQL),
    "file_to_bus_job": (logs.file_to_bus_job, logs.FILE_TO_BUS_SQL),
    "log_file_status": (logs.log_file_status, logs.LOG_FILE_STATUS_SQL),
    "tick_late_rows": (ticks.tick_late_rows, ticks.TICK_LATE_ROWS_SQL),
    "bus_partition_progress": (telemetry.bus_partition_progress, telemetry.BUS_PARTITION_PROGRESS_SQL),
}


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_sql(spark, data_root, folder, name):
    fn, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    df = fn(spark, data_dir)
    cols = df.columns
    got = [tuple(r) for r in df.collect()]
    con = duck(data_dir)
    quoted = ", ".join(f'"{x}"' for x in cols)
    rel = con.execute(f"select {quoted} from ({sql}) q").fetchall()
    assert_same_rows(got, rel)


def test_fanout_writes_each_tag_to_its_own_output(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    reports.write_fanout(spark, data_dir, f"{scratch}/map1", f"{scratch}/map2")
    con = duck(data_dir)
    for tag in ("map1", "map2"):
        got = [tuple(r) for r in spark.read.parquet(f"{scratch}/{tag}").select(
            "tag", "report_no", "ip", "log_time", "cnt").collect()]
        exp = con.execute(f"select * from ({reports.REPORT_FANOUT_SQL}) q where tag = '{tag}'").fetchall()
        assert_same_rows(got, exp)
