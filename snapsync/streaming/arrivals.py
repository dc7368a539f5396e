"""Stateful streaming jobs based on arrival time: hourly ingestion metrics and a stream-stream join."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsync.operators.clean import clean_rows
from snapsync.operators.constraints import has_missing_key
from snapsync.operators.joins import TILE_COLUMNS, assign_tiles
from snapsync.sources.archive import union_tables
from snapsync.sources.filesystem import FileSystem
from snapsync.sources.store import Store
from snapsync.spec import TableSpec
from snapsync.streaming.runner import run_available_now, for_each_batch

LATE_AFTER_DAYS = 7

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DST_SHIFT_HOURS = 2
_HOT_KEY_SHARE = 1 / 3


def run_metrics_stream(
    streams: Mapping[TableSpec, DataFrame], store: Store
) -> DataFrame:
    """Maintain and return counts of total, missing-key and late rows per table and arrival hour.

    There is no watermark, so no rows are dropped. State is one row per table and hour regardless of volume, and
    rows are partially aggregated before the shuffle.
    """
    key = ["table_name", "hour_start"]
    hour_start = F.expr(
        "timestampadd(HOUR, hour(landed_at), CAST(date(landed_at) AS timestamp_ntz)) AS hour_start"
    )
    lag = F.expr("datediff(date(landed_at), snapshot_date) AS lag")
    df = union_tables(
        streams,
        lambda spec: streams[spec].select(
            hour_start, lag, has_missing_key(spec).alias("keyless")
        ),
    )
    hourly_df = df.groupBy(*key).agg(
        F.count("*").alias("n_rows"),
        F.count_if("keyless").alias("n_keyless"),
        F.expr(f"count_if(lag >= {LATE_AFTER_DAYS}) AS n_late"),
        F.max("lag").alias("max_lag_days"),
    )
    table = store.table("arrival_metrics").create(hourly_df.schema, key)
    writer = for_each_batch(
        hourly_df, lambda batch_df, batch_id: table.upsert(batch_df, batch_id)
    ).outputMode("update")
    run_available_now(writer, store, "arrival_metrics", state_partitions=1)
    return table.read()


def _get_tile_grid_size(
    store: Store, query_name: str, state_partitions: int | None
) -> int:
    """Return the salting grid width that keeps hot-key partitions near average size. It is fixed on the first run."""
    fs = FileSystem(store.spark, store.root)
    path = f"{store.root}/grids/{query_name}"
    if not fs.exists(path):
        n_partitions = state_partitions or int(
            store.spark.conf.get("spark.sql.shuffle.partitions")
        )
        fs.publish_text(
            path,
            str(max(2, math.ceil(math.sqrt(n_partitions * _HOT_KEY_SHARE)))),
            store.root,
        )
    return int(fs.read_text(path))


def join_streams(
    streams: Mapping[TableSpec, DataFrame],
    store: Store,
    max_wait_hours: int,
    hot_keys: Mapping[TableSpec, Sequence[str]] | None = None,
    watermark_delay: str = "1 hour",
    state_partitions: int | None = None,
) -> DataFrame:
    """Join two streams on key and snapshot date, matching rows that arrive within `max_wait_hours` of each other.

    Each match is appended once to a Parquet sink, whose contents are returned: the key, `snapshot_date`, both payloads,
    and each side's `<table>_line_id` and `<table>_landed_at`. A row is evicted from state once the other stream is too
    far ahead. Rows more than `watermark_delay` out of order cannot be joined; the run then raises an error with their
    count.

    Hot keys cannot be predicted on a live stream, so by default every key is salted across a grid of state partitions.
    If they are known, pass each table's `hot_keys` (values of the first key column) to avoid replicating other keys.
    These lists must not change for the lifetime of the checkpoint.
    """
    left_spec, right_spec = streams
    query_name = f"{left_spec.name}_with_{right_spec.name}"
    grid_size = F.lit(_get_tile_grid_size(store, query_name, state_partitions))
    join_keys = [*left_spec.key, "snapshot_date"]

    def prepare_stream(spec: TableSpec) -> DataFrame:
        # Watermarks require a TIMESTAMP. Using the epoch offset avoids depending on the session time zone.
        event_time = f"timestamp_micros(timestampdiff(MICROSECOND, {_EPOCH}, landed_at)) AS {spec.name}_instant"
        prefixed_cols = (
            f"{column} AS {spec.name}_{column}" for column in ("line_id", "landed_at")
        )
        df = clean_rows(streams[spec], spec).selectExpr(
            *join_keys, *spec.payload, *prefixed_cols, event_time
        )
        return df.withWatermark(f"{spec.name}_instant", watermark_delay)

    def get_tile_count(spec: TableSpec) -> Column:
        if hot_keys is None:
            return grid_size
        return F.when(
            F.col(spec.key[0]).isin(list(hot_keys.get(spec, ()))), grid_size
        ).otherwise(1)

    row_ids = (f"{left_spec.name}_line_id", f"{right_spec.name}_line_id")
    left, right = assign_tiles(
        prepare_stream(left_spec),
        prepare_stream(right_spec),
        row_ids,
        get_tile_count(left_spec),
        get_tile_count(right_spec),
    )

    def build_time_bound(column: str, hours: int) -> str:
        left_ts, right_ts = (f"{spec.name}_{column}" for spec in streams)
        return f"{right_ts} >= {left_ts} - INTERVAL {hours} HOURS AND {right_ts} <= {left_ts} + INTERVAL {hours} HOURS"

    # The looser bound only drives state eviction. It is padded because a DST change can shorten a TIMESTAMP interval.
    time_condition = f"{build_time_bound('landed_at', max_wait_hours)} AND {build_time_bound('instant', max_wait_hours + _DST_SHIFT_HOURS)}"
    joined_df = (
        left.join(right, [*join_keys, *TILE_COLUMNS])
        .filter(time_condition)
        .drop(*TILE_COLUMNS, *(f"{spec.name}_instant" for spec in streams))
    )

    writer = joined_df.writeStream.format("parquet").option(
        "path", f"{store.root}/{query_name}"
    )
    if n_dropped := run_available_now(writer, store, query_name, state_partitions):
        raise RuntimeError(
            f"{n_dropped} tiled rows came more than {watermark_delay} out of order and were not paired"
        )
    return store.spark.read.schema(joined_df.schema).parquet(
        f"{store.root}/{query_name}"
    )
