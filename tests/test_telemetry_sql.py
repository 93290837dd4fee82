"""Telemetry aggregates compared with their reference SQL, run by DuckDB over the decoded or valid rows."""

import duckdb
import pytest
from compare import assert_same_rows

from millstream.plans import telemetry as TJ
from millstream.sources import telemetry as T
from millstream.sources.tables import read_table

CASES = {
    "alarm_code_daily": (TJ.alarm_code_daily, TJ.ALARM_CODE_DAILY_SQL),
    "machine_id_conflicts": (TJ.machine_id_conflicts, TJ.MACHINE_ID_CONFLICTS_SQL),
    "hourly_machine_rollup": (TJ.hourly_machine_rollup, TJ.HOURLY_MACHINE_ROLLUP_SQL),
    "silent_machines": (TJ.silent_machines, TJ.SILENT_MACHINES_SQL),
    "tool_life_latest": (TJ.tool_life_latest, TJ.TOOL_LIFE_LATEST_SQL),
    "alarm_message_top": (TJ.alarm_message_top, TJ.ALARM_MESSAGE_TOP_SQL),
    "status_text_variants": (TJ.status_text_variants, TJ.STATUS_TEXT_VARIANTS_SQL),
    "telemetry_field_profile": (TJ.telemetry_field_profile, TJ.TELEMETRY_FIELD_PROFILE_SQL),
    "daily_state_time": (TJ.daily_state_time, TJ.DAILY_STATE_TIME_SQL),
    "state_transition_counts": (TJ.state_transition_counts, TJ.STATE_TRANSITION_COUNTS_SQL),
    "latest_machine_state": (TJ.latest_machine_state, TJ.LATEST_MACHINE_STATE_SQL),
    "late_message_audit": (TJ.late_message_audit, TJ.LATE_MESSAGE_AUDIT_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def con(request, spark, data_root):
    import tempfile

    d = f"{data_root}/{request.param}"
    folder = tempfile.mkdtemp(prefix="millstream-telemetry-")
    TJ.decoded(spark, d).write.parquet(f"{folder}/telemetry")
    TJ.machine_states(spark, d).select(*TJ.STATE_COLUMNS, "arrival_ts").write.parquet(f"{folder}/states")
    TJ.state_segments(spark, d).write.parquet(f"{folder}/segments")
    valid = T.valid_messages(read_table(spark, d, "bus_messages"))
    valid.select("msg_id", "bus_partition", "bus_offset", "event_time").write.parquet(f"{folder}/valid")
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    c.execute(f"create view telemetry as select * from read_parquet('{folder}/telemetry/*.parquet')")
    c.execute(f"create view machine_states as select * from read_parquet('{folder}/states/*.parquet')")
    c.execute(f"create view state_segments as select * from read_parquet('{folder}/segments/*.parquet')")
    c.execute(f"create view valid_messages as select * from read_parquet('{folder}/valid/*.parquet')")
    return c, d


@pytest.mark.parametrize("name", sorted(CASES))
def test_aggregate_equals_sql(spark, con, name):
    c, d = con
    fn, sql = CASES[name]
    df = fn(spark, d)
    cols = ", ".join(f'"{x}"' for x in df.columns)
    exp = c.execute(f"select {cols} from ({sql}) q").fetchall()
    assert_same_rows([tuple(r) for r in df.collect()], exp)
