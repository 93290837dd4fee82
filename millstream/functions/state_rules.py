"""The machine-state rules: one state code per telemetry row.

The rules look at the row's alarm code and message (first elements of `an`
and `am`), program names, run and automation modes.  Only one rule depends on
the previous row: a reset keeps state 3 when the machine was already in 3,
otherwise it is 2.  That dependency is resolved without per-row state: a
reset row takes 3 exactly when the last row before it that is *not* a reset
row had state 3 (a stretch of resets carries 3 forward, or 2 when it starts
from anything else, and the first row's prior state 0 is not 3).  So the
state is a column expression plus one "last non-null value before" scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts the rules compare against, exactly as the machines send them.
ALARM = "ALarM"
RESET = "****(reset)"
START = "STaRT"
STOP = "STOP"
MEMORY_MODE = "MEMory"
MAIN_PROGRAM_ALARM = "O0123"
SERVO_PREFIX = "SV"
# Alarm-message fragments meaning "tool life reached" (lower-cased matches, then an exact one)
# and "new tool".
TOOL_LIFE_LOWER = ("dao ju shou ming dao", "qing que ren huan da")
TOOL_LIFE_EXACT = "TOOLLIFE DAO QI"
NEW_TOOL = "NEW TOOL"

# State codes.
RUNNING, STOPPED, ALARMED, PROGRAM_ALARM, MANUAL = 1, 2, 3, 9, 5
TOOL_LIFE, NEW_TOOL_STATE = 7, 8


def first_or_empty(arr: str | Column) -> Column:
    """First element of a list, '' when the list is null or empty."""
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.when(F.size(a) > 0, F.get(a, 0)).otherwise(F.lit(""))


def eq(col: str, text: str) -> Column:
    """Exact, null-safe text equality (null equals nothing)."""
    return F.col(col).eqNullSafe(F.lit(text))


def state_without_prior() -> Column:
    """State code from the row alone; null for reset rows, whose code depends on the prior state.

    Needs columns alarm_no, alarm_msg, mp, sp, alarm, aut, run.
    """
    alarm_no = F.coalesce(F.col("alarm_no"), F.lit(""))
    msg = F.coalesce(F.col("alarm_msg"), F.lit(""))
    lower_msg = F.lower(msg)
    tool_life = (
        lower_msg.contains(TOOL_LIFE_LOWER[0])
        | lower_msg.contains(TOOL_LIFE_LOWER[1])
        | msg.contains(TOOL_LIFE_EXACT)
    )
    return (
        F.when(
            ~alarm_no.startswith(SERVO_PREFIX) & (eq("mp", MAIN_PROGRAM_ALARM) | eq("sp", MAIN_PROGRAM_ALARM)),
            F.lit(PROGRAM_ALARM),
        )
        .when(
            eq("alarm", ALARM),
            F.when(tool_life, F.lit(TOOL_LIFE)).when(msg.contains(NEW_TOOL), F.lit(NEW_TOOL_STATE)).otherwise(
                F.lit(ALARMED)
            ),
        )
        .when(~eq("aut", MEMORY_MODE), F.lit(MANUAL))
        .when(eq("run", RESET), F.lit(None).cast("int"))
        .when(eq("run", STOP), F.lit(STOPPED))
        .otherwise(F.lit(RUNNING))
    )


def resolve_reset(own: str | Column, last_before: str | Column) -> Column:
    """Final state: the row's own code, or for reset rows 3 when the last non-reset state was 3, else 2."""
    o = F.col(own) if isinstance(own, str) else own
    lb = F.col(last_before) if isinstance(last_before, str) else last_before
    return F.coalesce(o, F.when(lb == ALARMED, F.lit(ALARMED)).otherwise(F.lit(STOPPED))).cast("int")
