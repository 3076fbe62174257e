"""Stateful deduplication that evicts idle groups and emits their rows for the caller to persist.

A watermark would bound the state by dropping late rows. Instead, a processing-time timeout evicts each idle group,
and the job stores the evicted rows in a table so that late rows can still be matched against them.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

IDLE_TIMEOUT = timedelta(hours=1)


def track_until_idle(
    stream: DataFrame,
    group_exprs: Sequence[Column],
    key_cols: Sequence[str],
    version_col: str,
    emit_key_cols: Sequence[str],
    idle_timeout: timedelta,
) -> DataFrame:
    """Deduplicate a stream of non-null integer columns on `key_cols`, keeping the highest `version_col`.

    Each batch emits the rows that are new or have a higher version, along with the rows in state that match them on
    `emit_key_cols`. Duplicates and older versions emit nothing. State is keyed by `group_exprs`; groups must be bounded
    in size and determined by `emit_key_cols`. Once a group has been idle for `idle_timeout`, the next batch emits all
    its rows flagged as `retired` and evicts them from state.
    """
    columns = stream.columns
    key_indices, emit_indices = (
        [columns.index(name) for name in names] for names in (key_cols, emit_key_cols)
    )
    version_index = columns.index(version_col)
    timeout_ms = max(1, idle_timeout // timedelta(milliseconds=1))

    def build_output(rows: np.ndarray, retired: bool) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=columns).assign(retired=retired)

    def update_state(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_rows = np.frombuffer(
            state.get[0] if state.exists else b"", "<i8"
        ).reshape(-1, len(columns))
        if state.hasTimedOut:
            state.remove()
            yield build_output(state_rows, retired=True)
            return
        is_new = np.zeros(len(state_rows), bool)
        for pdf in pdf_iter:
            state_rows = np.vstack([state_rows, pdf[columns].to_numpy(np.int64)])
            is_new = np.append(is_new, np.ones(len(pdf), bool))
            sort_order = np.argsort(~state_rows[:, version_index], kind="stable")
            latest_indices = sort_order[
                np.unique(
                    state_rows[sort_order][:, key_indices], axis=0, return_index=True
                )[1]
            ]
            state_rows = state_rows[latest_indices]
            is_new = is_new[latest_indices]
        state.update((state_rows.astype("<i8").tobytes(),))
        state.setTimeoutDuration(timeout_ms)
        emit_key_ids = np.unique(
            state_rows[:, emit_indices], axis=0, return_inverse=True
        )[1]
        yield build_output(
            state_rows[np.isin(emit_key_ids, emit_key_ids[is_new])], retired=False
        )

    typed = stream.select(*(col(name).cast("long") for name in columns))
    group_cols = {f"_group{index}": expr for index, expr in enumerate(group_exprs)}
    output_schema = ", ".join(
        [*(f"{name} bigint" for name in columns), "retired boolean"]
    )
    grouped = typed.withColumns(group_cols).groupBy(*group_cols)
    timeout_conf = GroupStateTimeout.ProcessingTimeTimeout
    return grouped.applyInPandasWithState(
        update_state, output_schema, "held binary", "update", timeout_conf
    )
